-- uses: cleaned_records
WITH partners AS (
    SELECT
        zone, date_trunc('month', order_date)::DATE AS month, partner_id,
        coalesce(sum(order_total), 0) AS revenue, count(order_id) AS total_orders
    FROM cleaned_records
    WHERE zone IS NOT NULL AND order_date IS NOT NULL AND partner_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    zone, month,
    (row_number() OVER (PARTITION BY zone, month ORDER BY revenue DESC, partner_id))::INT AS place,
    partner_id, revenue, total_orders,
    revenue / nullif(sum(revenue) OVER (PARTITION BY zone, month), 0) AS zone_share
FROM partners
QUALIFY place <= 5
