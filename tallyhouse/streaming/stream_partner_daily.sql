-- uses: cleaned_records, delivery_runs
SELECT
    partner_id, order_date, count(order_id) AS total_orders,
    sum(order_total) AS gross_revenue, sum(platform_commission) AS platform_revenue
FROM cleaned_records JOIN delivery_runs USING (load_no)
WHERE order_date IS NOT NULL AND (mark IS NULL OR order_date >= mark - 7)
GROUP BY partner_id, order_date
