-- uses: cleaned_records
-- Each order as last resent, and every record without an order id.
SELECT * FROM cleaned_records
QUALIFY order_id IS NULL OR index_id = max(index_id) OVER (PARTITION BY order_id)
