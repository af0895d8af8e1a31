-- uses: cleaned_records, delivery_runs
-- The records that a strict mark lets through, each with the run that takes it. A first load without dates ends it.
SELECT cleaned_records.*, run_no
FROM cleaned_records JOIN delivery_runs USING (load_no)
WHERE run_no = 1 OR (order_date > mark AND (SELECT mark FROM delivery_runs WHERE run_no = 2) IS NOT NULL)
