-- uses: cleaned_records
SELECT order_id, index_id, load_no, order_date, customer_id, partner_id, campaign_name, order_total, platform_commission
FROM cleaned_records
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_no, index_id) = 1
