-- uses: delivery_runs
WITH seen AS (
    SELECT
        run.load_no, customer_id, order_id, gmv, date_trunc('month', date)::DATE AS month,
        date = min(date) OVER (PARTITION BY run.load_no, customer_id) AS on_first_day
    FROM delivery_runs AS run JOIN raw_orders AS record ON record.load_no <= run.load_no
    WHERE date IS NOT NULL
), months AS (
    SELECT
        load_no, month,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) FILTER (on_first_day) AS new_customers,
        count(order_id) AS total_orders,
        sum(gmv) AS total_revenue
    FROM seen
    GROUP BY load_no, month
)
SELECT
    load_no, month, if(row_number() OVER runs = 1, 'insert', 'update') AS change_type,
    active_customers, new_customers, total_orders, total_revenue
FROM months
WINDOW runs AS (PARTITION BY month ORDER BY load_no)
QUALIFY [active_customers, new_customers, total_orders, total_revenue]
    IS DISTINCT FROM lag([active_customers, new_customers, total_orders, total_revenue]) OVER runs
