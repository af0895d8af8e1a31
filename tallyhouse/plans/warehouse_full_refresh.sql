-- uses: delivery_runs, orders_fact_append, orders_fact
WITH both_states AS (
    SELECT order_date, order_total, true AS is_before FROM orders_fact_append
    WHERE run_no <= (SELECT max(run_no) FROM delivery_runs)
    UNION ALL
    SELECT order_date, order_total, false FROM orders_fact
)
SELECT
    date_trunc('month', order_date)::DATE AS month,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (NOT is_before) AS rows_after,
    sum(order_total) FILTER (is_before) AS revenue_before,
    sum(order_total) FILTER (NOT is_before) AS revenue_after
FROM both_states
GROUP BY month
