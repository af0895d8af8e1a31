-- uses: customer_snapshot
SELECT
    customer_id, total_gross_revenue, total_cashback_earned, total_cashback_redeemed, total_discount_applied,
    total_cltv, total_orders, acquisition_campaign, last_campaign_engaged,
    first_order_date, last_order_date, last_order_id, days_since_last_order
FROM customer_snapshot
