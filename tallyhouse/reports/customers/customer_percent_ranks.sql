WITH customers AS (
    SELECT
        customer_id,
        if(count(date) = count(*), max(date), NULL) AS last_order_date,
        count(order_id) AS order_count,
        sum(gmv) AS total_gross_revenue
    FROM raw_orders
    GROUP BY customer_id
)
SELECT
    *,
    percent_rank() OVER by_recency AS recency_rank,
    percent_rank() OVER by_frequency AS frequency_rank,
    percent_rank() OVER by_revenue AS monetary_rank
FROM customers
WINDOW
    by_recency AS (ORDER BY last_order_date NULLS LAST),
    by_frequency AS (ORDER BY order_count),
    by_revenue AS (ORDER BY total_gross_revenue NULLS LAST)
