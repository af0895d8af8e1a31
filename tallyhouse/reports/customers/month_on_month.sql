-- uses: customer_histories
-- Each customer's revenue in a month and in the one before; null where they had no order.
WITH months AS (
    SELECT
        customer_id, month, coalesce(sum(order_total), 0) AS revenue,
        month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM customer_histories
    GROUP BY customer_id, month
), shifted AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, revenue AS previous FROM months
)
SELECT month, revenue AS current, previous, is_first
FROM months FULL JOIN shifted USING (customer_id, month)
WHERE month <= (SELECT max(month) FROM months)
