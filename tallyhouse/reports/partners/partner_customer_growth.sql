-- uses: customer_histories
WITH visits AS (
    SELECT *, list(DISTINCT month) OVER (PARTITION BY partner_id, customer_id) AS months_here FROM customer_histories
)
SELECT
    partner_id, month,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (month = list_min(months_here)) AS new_to_partner,
    count(DISTINCT customer_id) FILTER (list_contains(months_here, (month - INTERVAL 1 MONTH)::DATE))
        AS retained_customers,
    count(*) FILTER (place = 1) AS new_to_platform,
    coalesce(sum(order_total), 0) AS revenue
FROM visits
GROUP BY partner_id, month
