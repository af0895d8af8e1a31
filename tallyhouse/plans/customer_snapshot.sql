-- uses: customer_ledger
SELECT
    customer_id,
    running_gross_revenue AS total_gross_revenue, running_cashback_earned AS total_cashback_earned,
    running_cashback_redeemed AS total_cashback_redeemed, running_discount_applied AS total_discount_applied,
    running_cltv AS total_cltv, running_total_orders AS total_orders,
    acquisition_campaign, last_campaign_engaged, order_date AS last_order_date, last_order_id, last_partner_id,
    first_order_date, days_since_last_order, cashback_promo_status
FROM customer_ledger AS entry
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY entry.order_date, last_order_id, index_id)
    = count(*) OVER (PARTITION BY customer_id)
