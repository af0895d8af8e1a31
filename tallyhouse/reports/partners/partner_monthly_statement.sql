-- uses: latest_copies
WITH months AS (
    SELECT
        partner_id, date_trunc('month', order_date)::DATE AS month,
        count(*) AS total_orders,
        coalesce(sum(order_total), 0) AS gross_revenue,
        coalesce(sum(platform_commission), 0) AS commission,
        coalesce(sum(merchant_discount_share), 0) AS discount_cost,
        coalesce(sum(merchant_cashback_share), 0) AS cashback_cost,
        gross_revenue - commission - discount_cost - cashback_cost AS net_amount
    FROM latest_copies
    GROUP BY partner_id, month
)
SELECT *, sum(net_amount) OVER (PARTITION BY partner_id ORDER BY month) AS running_net_amount FROM months
