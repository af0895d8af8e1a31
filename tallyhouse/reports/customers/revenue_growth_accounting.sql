-- uses: month_on_month
SELECT
    month,
    coalesce(sum(current), 0) AS revenue,
    coalesce(sum(current) FILTER (is_first), 0) AS new_revenue,
    coalesce(sum(current) FILTER (NOT is_first AND previous IS NULL), 0) AS resurrected_revenue,
    coalesce(sum(current - previous) FILTER (current > previous), 0) AS expansion,
    coalesce(sum(previous - current) FILTER (current < previous), 0) AS contraction,
    coalesce(sum(previous) FILTER (current IS NULL), 0) AS churned_revenue
FROM month_on_month
GROUP BY month
