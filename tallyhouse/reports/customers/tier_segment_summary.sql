-- uses: customer_tiers
SELECT
    activity_status, frequency_segment, monetary_segment,
    count(DISTINCT [tiers.customer_id]) AS customers,
    count(order_id) AS total_orders,
    coalesce(sum(gmv), 0) AS revenue,
    coalesce(sum(platform_commission), 0) AS cltv,
    revenue / nullif(sum(sum(gmv)) OVER (), 0) AS revenue_share
FROM customer_tiers AS tiers JOIN raw_orders AS record ON record.customer_id IS NOT DISTINCT FROM tiers.customer_id
GROUP BY activity_status, frequency_segment, monetary_segment
