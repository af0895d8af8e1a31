WITH versions AS (
    SELECT order_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (index_id, load_no) FROM raw_orders)
    GROUP BY order_id
)
SELECT
    order_id, count(*) AS records, versions, min(load_no) AS first_load, max(load_no) AS last_load,
    max(index_id) AS latest_index_id,
    sum(coalesce(gmv, 0)) - last(coalesce(gmv, 0) ORDER BY index_id) AS excess_revenue
FROM raw_orders JOIN versions USING (order_id)
GROUP BY order_id, versions
HAVING count(*) > 1
