-- uses: cleaned_records
WITH days AS (
    SELECT order_date, count(*) >= greatest(2, 0.1 * median(count(*)) OVER ()) AS is_trading_day
    FROM cleaned_records
    WHERE order_date IS NOT NULL
    GROUP BY order_date
), last_day AS (
    SELECT coalesce(max(order_date) FILTER (is_trading_day), median(order_date)::DATE) FROM days
), aged AS (
    SELECT partner_id, date_diff('day', order_date, (FROM last_day)) AS age
    FROM cleaned_records
    WHERE partner_id IS NOT NULL AND order_id IS NOT NULL
), partners AS (
    SELECT
        partner_id,
        count(*) AS orders,
        count(*) FILTER (age >= 28) AS earlier_orders,
        count(*) FILTER (age < 28) AS recent_orders,
        sum(recent_orders) OVER () / sum(orders) OVER () AS recent_share
    FROM aged
    WHERE age >= 0 AND age < 28 + 84
    GROUP BY partner_id
)
SELECT
    partner_id, earlier_orders, recent_orders,
    earlier_orders * recent_share / nullif(1 - recent_share, 0) AS expected_orders,
    coalesce((orders * recent_share - recent_orders) / nullif(sqrt(orders * recent_share * (1 - recent_share)), 0), 0)
        AS drop_score,
    drop_score > 3 AS is_declining
FROM partners
