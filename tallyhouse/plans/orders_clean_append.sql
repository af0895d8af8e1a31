-- uses: cleaned_records, delivery_runs
SELECT run_no, record.* EXCLUDE (load_no)
FROM delivery_runs AS run JOIN cleaned_records AS record ON record.load_no <= run.load_no
WHERE run_no = 1 OR order_date >= coalesce(mark, DATE '1900-01-01')
