WITH tables AS (
    SELECT
        count(*) AS records,
        sum(gmv) AS revenue,
        count(DISTINCT [customer_id]) AS customers,
        count(DISTINCT [date_trunc('month', date)]) AS months,
        count(DISTINCT (promo_name, date)) FILTER (promo_name <> 'NO PROMO') AS campaign_days,
        sum(gmv) FILTER (promo_name <> 'NO PROMO') AS campaign_revenue
    FROM raw_orders
)
SELECT
    unnest(['orders_clean', 'orders_fact', 'customer_ledger', 'partner_ledger']) AS table_name,
    'staging' AS layer, records AS row_count, revenue
FROM tables
UNION ALL SELECT 'campaign_ledger', 'staging', campaign_days, campaign_revenue FROM tables
UNION ALL SELECT 'customer_snapshot', 'intermediate', customers, revenue FROM tables
UNION ALL SELECT 'growth_monthly', 'intermediate', months, revenue FROM tables
UNION ALL SELECT 'customer_tiers', 'modeling', customers, revenue FROM tables
