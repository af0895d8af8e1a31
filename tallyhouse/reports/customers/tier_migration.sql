-- uses: customer_histories
WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', order_date)::DATE AS quarter FROM customer_histories
), ranked AS (
    SELECT
        quarter, customer_id,
        percent_rank() OVER (PARTITION BY quarter ORDER BY max(order_date)) AS recency,
        percent_rank() OVER (PARTITION BY quarter ORDER BY count(order_id)) AS frequency,
        percent_rank() OVER (PARTITION BY quarter ORDER BY sum(order_total)) AS monetary
    FROM quarters JOIN customer_histories ON date_trunc('quarter', order_date) <= quarter
    GROUP BY quarter, customer_id
), moves AS (
    SELECT
        quarter, measure,
        ['bottom', 'middle', 'top'][1 + (rank >= 0.3)::INT + (rank >= 0.7)::INT] AS to_tier,
        lag(to_tier, 1, 'new') OVER (PARTITION BY customer_id, measure ORDER BY quarter) AS from_tier
    FROM ranked UNPIVOT (rank FOR measure IN (recency, frequency, monetary))
)
SELECT quarter, measure, from_tier, to_tier, count(*) AS customers FROM moves GROUP BY ALL
