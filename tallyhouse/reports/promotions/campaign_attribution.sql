-- uses: customer_histories
WITH records AS (
    SELECT
        customer_id, place, coalesce(platform_commission, 0) AS commission,
        first_value(nullif(campaign_name, 'NO PROMO') IGNORE NULLS) OVER history AS earliest,
        last_value(nullif(campaign_name, 'NO PROMO') IGNORE NULLS) OVER history AS latest
    FROM customer_histories
    WINDOW history AS (PARTITION BY customer_id ORDER BY place)
), debuts AS (
    SELECT customer_id, campaign_name, min(place) AS debut
    FROM customer_histories
    WHERE campaign_name <> 'NO PROMO'
    GROUP BY customer_id, campaign_name
), touches AS (
    SELECT records.*, campaign_name, count(*) OVER (PARTITION BY records.customer_id, place) AS touched
    FROM records LEFT JOIN debuts ON debuts.customer_id = records.customer_id AND debut <= place
)
SELECT
    campaign_name,
    coalesce(sum(commission) FILTER (campaign_name IS NOT DISTINCT FROM earliest), 0) AS first_touch,
    coalesce(sum(commission) FILTER (campaign_name IS NOT DISTINCT FROM latest), 0) AS last_touch,
    sum(commission::DOUBLE / touched) AS equal_split
FROM touches
GROUP BY campaign_name
