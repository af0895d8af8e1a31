-- uses: latest_copies
WITH grants AS (
    SELECT
        date_trunc('month', cashback_expiration_date)::DATE AS expiry_month,
        cashback_gained,
        CASE WHEN cashback_remaining < 0 THEN 0
             WHEN cashback_remaining < cashback_gained THEN cashback_remaining
             ELSE cashback_gained END AS remainder,
        cashback_expiration_date < (SELECT max(date) FROM raw_orders) AS is_past
    FROM latest_copies
    WHERE cashback_gained > 0
)
SELECT
    expiry_month, count(*) AS grants, sum(cashback_gained) AS gained, gained - sum(remainder) AS used,
    coalesce(sum(remainder) FILTER (is_past), 0) AS lapsed, sum(remainder) - lapsed AS outstanding
FROM grants
GROUP BY expiry_month
