WITH columns AS (
    SELECT column_name, column_type, (SELECT count(*) FROM raw_orders) AS row_count
    FROM (DESCRIBE raw_orders)
    WHERE column_name <> 'load_no'
), cells AS (
    SELECT column_name, text, count(*) AS records
    FROM (SELECT COLUMNS(* EXCLUDE (load_no))::VARCHAR FROM raw_orders) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, text
)
SELECT
    column_name,
    row_count,
    (row_count - coalesce(sum(records), 0))::BIGINT AS null_count,
    count(text) AS distinct_count,
    coalesce(max(records), 0) AS top_count,
    if(column_type = 'VARCHAR', coalesce(sum(records) FILTER (text <> trim(text, ' ')), 0), NULL)::BIGINT
        AS padded_count,
    if(column_type = 'VARCHAR', max(length(text)), NULL)::INT AS max_length,
    if(column_type LIKE 'DECIMAL%', coalesce(sum(records) FILTER (text LIKE '-%'), 0), NULL)::BIGINT AS negative_count
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type, row_count
