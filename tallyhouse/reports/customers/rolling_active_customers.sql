-- uses: customer_histories
WITH visits AS (
    SELECT customer_id, order_date AS day, min(place) = 1 AS is_first FROM customer_histories GROUP BY ALL
)
SELECT
    order_date,
    count(DISTINCT customer_id) FILTER (day = order_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > order_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    count(*) FILTER (is_first) AS new_30d,
    active_1d / active_30d AS stickiness
FROM (SELECT DISTINCT order_date FROM customer_histories) JOIN visits ON day BETWEEN order_date - 29 AND order_date
GROUP BY order_date
