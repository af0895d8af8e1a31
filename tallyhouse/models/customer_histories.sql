-- uses: cleaned_records
-- The records with a customer and a date, each with its place in the customer's history.
SELECT
    *,
    date_trunc('month', order_date)::DATE AS month,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, index_id) AS place
FROM cleaned_records
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
