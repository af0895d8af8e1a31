-- uses: month_on_month
SELECT
    month,
    count(current) AS active_customers,
    count(*) FILTER (is_first) AS new_customers,
    count(current + previous) AS retained_customers,
    count(*) FILTER (NOT is_first AND previous IS NULL) AS resurrected_customers,
    count(*) FILTER (current IS NULL) AS churned_customers,
    (new_customers + resurrected_customers) / nullif(churned_customers, 0) AS quick_ratio
FROM month_on_month
GROUP BY month
