-- uses: customer_histories
WITH visits AS (
    SELECT
        customer_id, order_date,
        row_number() OVER in_time = 1 AS first_day,
        lead(order_date) OVER in_time <= order_date + 30 AS came_back,
        order_date + 30 <= max(order_date) OVER () AS is_observed
    FROM (SELECT DISTINCT customer_id, order_date FROM customer_histories)
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT
    CASE WHEN NOT coalesce(order_total > 0, false) OR discount < 0 THEN 0
         WHEN discount >= order_total THEN 100
         ELSE (discount * 2000)::HUGEINT // (order_total * 100)::HUGEINT * 5 END::INT AS band,
    first_day,
    count(*) AS records,
    avg(order_total) AS mean_order_total,
    sum(coalesce(platform_commission, 0) - coalesce(platform_discount_share, 0) - coalesce(platform_cashback_share, 0))
        AS platform_net_revenue,
    count(*) FILTER (is_observed) AS observed,
    count(*) FILTER (is_observed AND came_back) AS returned
FROM customer_histories JOIN visits USING (customer_id, order_date)
GROUP BY band, first_day
