-- uses: customer_snapshot
SELECT
    snapshot.customer_id, total_gross_revenue, total_cashback_earned, total_cltv, total_orders, acquisition_campaign,
    last_campaign_engaged, first_order_date, last_order_date, last_order_id, days_since_last_order, totals_as_of
FROM customer_snapshot AS snapshot
JOIN (SELECT customer_id, max(load_no) AS totals_as_of FROM raw_orders GROUP BY customer_id) AS loads
    ON loads.customer_id IS NOT DISTINCT FROM snapshot.customer_id
