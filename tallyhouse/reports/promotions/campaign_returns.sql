WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id, index_id) AS place FROM raw_orders
)
SELECT
    promo_name AS campaign_name,
    count(order_id) AS conversions,
    count(DISTINCT customer_id) AS customers,
    count(customer_id) FILTER (place = 1) AS acquired,
    coalesce(sum(gmv), 0) AS revenue,
    coalesce(sum(platform_commission), 0) AS ad_profit,
    coalesce(sum(discount), 0) + coalesce(sum(cashback_gained), 0) AS total_cost,
    coalesce(sum(platform_discount_share), 0) + coalesce(sum(platform_cashback_share), 0) AS platform_cost,
    (ad_profit - platform_cost) / nullif(platform_cost, 0) AS platform_return,
    platform_cost / nullif(acquired, 0) AS cost_per_acquired
FROM placed
WHERE promo_name <> 'NO PROMO'
GROUP BY promo_name
