-- uses: cleaned_records
WITH counted AS (
    SELECT
        *,
        count(zone) OVER (PARTITION BY store_name, branch_name, zone) AS in_zone,
        count(cuisine) OVER (PARTITION BY store_name, branch_name, cuisine) AS in_cuisine
    FROM cleaned_records
    WHERE partner_id IS NOT NULL
)
SELECT
    store_name, branch_name, partner_id,
    count(*) OVER (PARTITION BY partner_id) AS pairs_sharing_id,
    count(*) AS records,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    first(zone ORDER BY in_zone DESC, zone) AS zone,
    first(cuisine ORDER BY in_cuisine DESC, cuisine) AS cuisine
FROM counted
GROUP BY store_name, branch_name, partner_id
