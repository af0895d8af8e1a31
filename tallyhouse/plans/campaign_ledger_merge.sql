-- uses: orders_clean_append
WITH offered AS (
    SELECT * FROM orders_clean_append WHERE campaign_name <> 'NO PROMO'
), taken AS (
    SELECT * FROM offered AS record
    WHERE run_no = 1
       OR (order_date > (SELECT max(order_date) FROM offered WHERE offered.run_no < record.run_no)
           AND (SELECT max(order_date) FROM offered WHERE run_no = 1) IS NOT NULL)
)
SELECT
    campaign_name, order_date,
    (sum(count(order_id)) OVER so_far)::BIGINT AS running_total_conversions,
    sum(sum(order_total)) OVER so_far AS running_total_revenue,
    sum(sum(platform_commission)) OVER so_far AS running_total_ad_profit,
    sum(sum(discount)) OVER so_far AS running_total_ad_spend,
    sum(sum(cashback_gained)) OVER so_far AS running_total_incentives,
    sum(sum(discount + cashback_gained)) OVER so_far AS running_total_campaign_cost,
    run_no
FROM taken
GROUP BY run_no, campaign_name, order_date
WINDOW so_far AS (PARTITION BY run_no, campaign_name ORDER BY order_date)
