-- uses: cleaned_records
WITH sales AS (
    SELECT
        *,
        (order_total * 100)::HUGEINT AS value_cents,
        (platform_commission * 100)::HUGEINT AS commission_cents,
        (commission_cents * 200 + value_cents) // (value_cents * 2) AS charged
    FROM cleaned_records
    WHERE partner_id IS NOT NULL AND order_total > 0 AND platform_commission IS NOT NULL
), usual AS (
    SELECT partner_id, charged::BIGINT AS usual_percent
    FROM sales
    GROUP BY partner_id, charged
    QUALIFY count(*) * 2 > sum(count(*)) OVER (PARTITION BY partner_id)
)
SELECT
    index_id, order_id, partner_id, order_total, platform_commission, usual_percent,
    if(order_total > 0, round(order_total::DECIMAL(30, 2) * usual_percent * 0.01, 2), NULL)
        - coalesce(platform_commission, 0) AS shortfall
FROM cleaned_records LEFT JOIN usual USING (partner_id)
WHERE platform_commission IS NULL OR abs(shortfall) > 0.01
