-- uses: orders_fact_append, delivery_runs
WITH facts AS (
    SELECT
        *,
        date_trunc('month', order_date)::DATE AS month,
        order_date = min(order_date) OVER (PARTITION BY customer_id) AS on_first_day
    FROM orders_fact_append
    WHERE run_no IN (SELECT run_no FROM delivery_runs)
)
SELECT
    month,
    if(month IS NULL, 1, (SELECT max(run_no) FROM delivery_runs)) AS run_no,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (on_first_day) AS new_customers,
    count(order_id) AS total_orders,
    sum(order_total) AS total_revenue,
    sum(platform_commission) AS platform_gross_revenue
FROM facts
WHERE month IS NULL OR month >= (SELECT min(month) FROM facts WHERE run_no = 1)
GROUP BY month
