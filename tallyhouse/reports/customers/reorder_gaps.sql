-- uses: customer_histories
WITH gaps AS (
    SELECT
        month,
        if(cashback_gained IS NULL, 'No Cashback',
           if(cashback_remaining < cashback_gained, 'Used The Promo', 'Not Used'))
            AS cashback_promo_status,
        date_diff('day', order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY place))::INT AS gap
    FROM customer_histories
)
SELECT
    month, cashback_promo_status, count(*) AS records, count(gap) AS reorders, avg(gap) AS mean_gap,
    list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS median_gap,
    list(gap ORDER BY gap)[(9 * count(gap) + 9) // 10] AS p90_gap
FROM gaps
GROUP BY month, cashback_promo_status
