WITH RECURSIVE uses AS (
    SELECT promo_name, promo_id, count(order_id) AS orders, sum(gmv) AS revenue
    FROM raw_orders
    WHERE promo_name <> 'NO PROMO'
    GROUP BY promo_name, promo_id
), reachable (origin, name) AS (
    SELECT promo_name, promo_name FROM uses
    UNION
    SELECT origin, there.promo_name
    FROM reachable
    JOIN uses AS here ON here.promo_name = name AND here.promo_id <> '0'
    JOIN uses AS there ON there.promo_id = here.promo_id
)
SELECT
    origin AS campaign_name, min(name) AS family, count(DISTINCT name) AS family_names,
    sum(orders)::BIGINT AS family_conversions, sum(revenue) AS family_revenue
FROM reachable JOIN uses ON promo_name = name
GROUP BY origin
