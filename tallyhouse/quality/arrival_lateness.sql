-- uses: delivery_runs
SELECT
    greatest(date_diff('day', date, mark), 0)::INT AS days_late,
    count(*) AS records,
    coalesce(sum(gmv), 0) AS revenue,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM raw_orders JOIN delivery_runs USING (load_no)
WHERE date IS NOT NULL AND mark IS NOT NULL
GROUP BY days_late
