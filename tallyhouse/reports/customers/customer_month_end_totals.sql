-- uses: customer_histories
SELECT
    customer_id, month_end,
    count(order_id) AS total_orders,
    sum(order_total) AS total_gross_revenue,
    sum(platform_commission) AS total_cltv,
    max(order_date) AS last_order_date,
    arg_max_null(campaign_name, place) AS last_campaign_engaged,
    date_diff('day', max(order_date), month_end)::INT AS days_inactive
FROM (SELECT DISTINCT last_day(order_date) AS month_end FROM customer_histories)
JOIN customer_histories ON order_date <= month_end
GROUP BY customer_id, month_end
