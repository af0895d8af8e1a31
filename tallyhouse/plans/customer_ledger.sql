-- uses: cleaned_records
SELECT
    index_id, customer_id, order_date,
    sum(order_total) OVER so_far AS running_gross_revenue,
    sum(cashback_gained) OVER so_far AS running_cashback_earned,
    sum(discount) OVER so_far AS running_discount_applied,
    sum(platform_commission) OVER so_far AS running_cltv,
    sum(cashback_redeemed) OVER so_far AS running_cashback_redeemed,
    sum(platform_discount_share) OVER so_far AS running_platform_discount_share,
    sum(merchant_discount_share) OVER so_far AS running_merchant_discount_share,
    sum(platform_cashback_share) OVER so_far AS running_platform_cashback_share,
    sum(merchant_cashback_share) OVER so_far AS running_merchant_cashback_share,
    count(order_id) OVER so_far AS running_total_orders,
    first(campaign_name) OVER so_far AS acquisition_campaign,
    first(campaign_name) OVER day_backwards AS last_campaign_engaged,
    order_id AS last_order_id,
    partner_id AS last_partner_id,
    min(order_date) OVER customer AS first_order_date,
    max(order_date) OVER customer AS last_order_date,
    date_diff('day', lag(order_date) OVER so_far, order_date)::INT AS days_since_last_order,
    if(cashback_gained IS NULL, 'No Cashback', if(cashback_remaining < cashback_gained, 'Used The Promo', 'Not Used'))
        AS cashback_promo_status
FROM cleaned_records
WINDOW
    customer AS (PARTITION BY customer_id),
    so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id, index_id),
    day_backwards AS (PARTITION BY customer_id, order_date ORDER BY order_id DESC NULLS FIRST, index_id DESC)
