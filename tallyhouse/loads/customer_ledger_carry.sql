-- uses: customer_ledger
SELECT
    index_id, entry.customer_id, order_date, running_gross_revenue, running_cltv, running_total_orders,
    acquisition_campaign, first_order_date, last_order_date, days_since_last_order,
    max(load_no) OVER (PARTITION BY entry.customer_id ORDER BY order_date, order_id, index_id) AS totals_as_of
FROM customer_ledger AS entry JOIN raw_orders USING (index_id)
