-- uses: customer_histories, first_month_cohorts
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    new_customers AS cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / new_customers AS retention,
    coalesce(sum(order_total), 0) AS revenue,
    sum(coalesce(sum(platform_commission), 0)) OVER (PARTITION BY cohort_month ORDER BY month) / new_customers
        AS cltv_per_customer
FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM customer_histories)
JOIN first_month_cohorts USING (cohort_month)
GROUP BY cohort_month, month, new_customers
