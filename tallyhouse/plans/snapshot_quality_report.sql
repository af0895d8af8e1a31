-- uses: customer_snapshot
WITH nulls AS (
    SELECT count(*) - count(COLUMNS('^(customer_id|total_.*|last_order_date|last_order_id)$'))
    FROM customer_snapshot
), results AS (
    SELECT 'not_null' AS check_name, * FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'unique', 'customer_id', count(*)
    FROM (SELECT customer_id FROM customer_snapshot GROUP BY customer_id HAVING count(customer_id) > 1)
)
SELECT check_name, column_name, failures, failures = 0 AS passed FROM results
