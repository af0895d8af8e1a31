-- uses: customer_histories
WITH pauses AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY place) + 30 AS after_pause
    FROM customer_histories
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY place) AS spell_no FROM pauses
)
SELECT
    customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end, count(order_id) AS total_orders,
    sum(order_total) AS revenue, first(campaign_name ORDER BY place) AS opening_campaign
FROM numbered
GROUP BY customer_id, spell_no
