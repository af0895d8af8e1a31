-- uses: cleaned_records
SELECT
    campaign_name, order_date,
    count(order_id) OVER through_day AS running_total_conversions,
    sum(order_total) OVER through_day AS running_total_revenue,
    sum(platform_commission) OVER through_day AS running_total_ad_profit,
    sum(discount) OVER through_day AS running_total_ad_spend,
    sum(cashback_gained) OVER through_day AS running_total_incentives,
    sum(discount + cashback_gained) OVER through_day AS running_total_campaign_cost,
    max(load_no) OVER through_day AS totals_as_of
FROM cleaned_records
WHERE campaign_name <> 'NO PROMO'
WINDOW through_day AS (PARTITION BY campaign_name ORDER BY order_date)
QUALIFY row_number() OVER (PARTITION BY campaign_name, order_date) = 1
