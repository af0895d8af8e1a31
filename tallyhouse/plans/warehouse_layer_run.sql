-- uses: warehouse_build
WITH earlier AS (SELECT * FROM raw_orders WHERE load_no < (SELECT max(load_no) FROM raw_orders))
SELECT
    table_name, layer, layer = 'staging' AS rebuilt,
    CASE WHEN layer = 'staging' THEN row_count
         WHEN table_name = 'growth_monthly' THEN (SELECT count(DISTINCT [date_trunc('month', date)]) FROM earlier)
         ELSE (SELECT count(DISTINCT [customer_id]) FROM earlier) END AS row_count
FROM warehouse_build
