-- uses: orders_clean, customer_ledger, partner_ledger, campaign_ledger, growth_monthly, customer_tiers
WITH entries AS (
    SELECT
        unnest(['orders_clean', 'orders_fact']) AS table_name, order_date AS day, order_total AS revenue,
        NULL AS new_customers, NULL AS high_value
    FROM orders_clean
    UNION ALL SELECT 'customer_ledger', order_date, running_gross_revenue, NULL, NULL FROM customer_ledger
    UNION ALL SELECT 'partner_ledger', order_date, running_gross_revenue, NULL, NULL FROM partner_ledger
    UNION ALL SELECT 'campaign_ledger', order_date, running_total_revenue, NULL, NULL FROM campaign_ledger
    UNION ALL SELECT 'customer_snapshot', last_order_date, total_gross_revenue, NULL, NULL FROM customer_tiers
    UNION ALL SELECT 'growth_monthly', month, total_revenue, new_customers, NULL FROM growth_monthly
    UNION ALL
    SELECT 'customer_tiers', last_order_date, total_gross_revenue, NULL, (monetary_segment LIKE 'High%')::INT
    FROM customer_tiers
)
SELECT
    table_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count, sum(revenue) AS revenue_sum,
    sum(new_customers)::BIGINT AS new_customers, sum(high_value)::BIGINT AS high_value
FROM entries
GROUP BY ALL
