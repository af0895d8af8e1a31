-- uses: customer_histories
SELECT
    cohort_month,
    count(DISTINCT customer_id) AS new_customers,
    count(DISTINCT customer_id) FILTER (month > cohort_month) AS returning_customers,
    coalesce(sum(order_total), 0) AS lifetime_revenue,
    coalesce(sum(platform_commission), 0) AS lifetime_cltv
FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM customer_histories)
GROUP BY cohort_month
