-- One run per load, with its mark: the greatest date in earlier loads.
SELECT
    load_no,
    (row_number() OVER (ORDER BY load_no))::INT AS run_no,
    max(max(date)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM raw_orders
GROUP BY load_no
