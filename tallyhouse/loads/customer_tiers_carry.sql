-- uses: customer_tiers
SELECT * FROM customer_tiers
