-- uses: orders_clean
SELECT * FROM orders_clean
