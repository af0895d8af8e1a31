-- uses: cleaned_records, delivery_runs
WITH runs AS (
    SELECT * FROM delivery_runs
    UNION ALL
    SELECT max(load_no), max(run_no) + 1, (SELECT max(date) FROM raw_orders) FROM delivery_runs
), cleaned AS (
    SELECT run_no AS stored_in, record.*
    FROM runs JOIN cleaned_records AS record ON record.load_no <= runs.load_no
    WHERE run_no = 1 OR order_date >= coalesce(mark, DATE '1900-01-01')
)
SELECT run_no, order_id, order_date, order_total, customer_id, partner_id, campaign_name, platform_commission
FROM runs JOIN cleaned ON stored_in <= run_no
WHERE run_no = 1 OR order_date >= coalesce(mark, DATE '1900-01-01')
