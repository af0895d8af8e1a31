-- uses: growth_monthly
SELECT
    month, active_customers, new_customers, total_orders, total_revenue,
    platform_gross_revenue, total_platform_spend, platform_net_revenue
FROM growth_monthly
WHERE month IS NOT NULL
