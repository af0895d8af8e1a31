SELECT
    month,
    ['zone_cuisine', 'zone', 'cuisine', 'all'][1 + grouping(zone, cuisine)] AS grain,
    zone, cuisine,
    count(DISTINCT customer_id) AS active_customers,
    count(order_id) AS total_orders,
    sum(gmv) AS total_revenue,
    sum(platform_commission) AS platform_gross_revenue,
    sum(platform_discount_share + platform_cashback_share) AS total_platform_spend,
    platform_gross_revenue - total_platform_spend AS platform_net_revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM raw_orders WHERE date IS NOT NULL)
GROUP BY month, CUBE (zone, cuisine)
