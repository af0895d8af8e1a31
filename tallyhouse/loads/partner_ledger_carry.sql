-- uses: partner_ledger
SELECT
    index_id, partner_id, order_date,
    running_gross_revenue, running_partner_net_revenue, running_platform_revenue, running_total_orders,
    max(load_no) OVER (PARTITION BY partner_id ORDER BY order_date, order_id, index_id) AS totals_as_of
FROM partner_ledger JOIN raw_orders USING (index_id)
