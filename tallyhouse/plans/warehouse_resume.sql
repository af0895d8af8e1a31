WITH marked AS (
    SELECT date, load_no < max(load_no) OVER () AS in_first_run FROM raw_orders
), copies AS (
    SELECT
        date,
        in_first_run::INT AS first_run,
        max(date) FILTER (in_first_run) OVER () AS mark,
        coalesce(date >= coalesce(mark, DATE '1900-01-01'), false)::INT AS from_mark,
        coalesce(date > mark, false)::INT AS after_mark
    FROM marked
), stored AS (
    SELECT
        date AS order_date,
        sum(first_run + from_mark) AS orders_clean,
        sum(first_run + from_mark * (first_run + from_mark)) AS orders_fact,
        sum(first_run + after_mark) AS customer_ledger,
        sum(first_run + after_mark) AS partner_ledger
    FROM copies
    GROUP BY date
)
SELECT table_name, order_date, row_count::BIGINT AS row_count
FROM stored UNPIVOT (row_count FOR table_name IN (orders_clean, orders_fact, customer_ledger, partner_ledger))
WHERE row_count > 0
