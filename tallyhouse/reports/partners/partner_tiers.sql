-- uses: cleaned_records
WITH partners AS (
    SELECT
        partner_id, max(order_date) AS last_order_date, count(order_id) AS total_orders,
        count(DISTINCT customer_id) AS customers, coalesce(sum(order_total), 0) AS gross_revenue
    FROM cleaned_records
    WHERE partner_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY partner_id
), ranked AS (
    SELECT
        *,
        percent_rank() OVER (ORDER BY last_order_date) AS recency,
        percent_rank() OVER (ORDER BY total_orders) AS frequency,
        percent_rank() OVER (ORDER BY gross_revenue) AS monetary
    FROM partners
)
SELECT
    * EXCLUDE (recency, frequency, monetary),
    ['bottom', 'middle', 'top'][1 + (recency >= 0.3)::INT + (recency >= 0.7)::INT] AS recency_tier,
    ['bottom', 'middle', 'top'][1 + (frequency >= 0.3)::INT + (frequency >= 0.7)::INT] AS frequency_tier,
    ['bottom', 'middle', 'top'][1 + (monetary >= 0.3)::INT + (monetary >= 0.7)::INT] AS monetary_tier,
    sum(gross_revenue) OVER (ORDER BY gross_revenue DESC) / nullif(sum(gross_revenue) OVER (), 0) AS cumulative_share
FROM ranked
