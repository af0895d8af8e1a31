-- uses: delivery_runs
SELECT
    run.load_no, mark,
    count(*) FILTER (record.load_no = run.load_no) AS records,
    count(*) FILTER (record.load_no = run.load_no AND date IS NULL) AS undated,
    count(*) FILTER (record.load_no = run.load_no AND date < mark) AS before_mark,
    count(*) FILTER (record.load_no = run.load_no AND date = mark) AS on_mark,
    records - undated - before_mark - on_mark AS after_mark,
    count(*) FILTER (record.load_no < run.load_no AND date = mark) AS reread,
    coalesce(sum(gmv) FILTER (record.load_no = run.load_no AND date < mark), 0) AS late_revenue,
    coalesce(sum(gmv) FILTER (record.load_no < run.load_no AND date = mark), 0) AS reread_revenue,
    date_diff('day', min(date) FILTER (record.load_no = run.load_no AND date < mark), mark)::INT AS max_days_late
FROM delivery_runs AS run JOIN raw_orders AS record ON record.load_no <= run.load_no
GROUP BY run.load_no, mark
