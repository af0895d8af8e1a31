-- uses: latest_copies, latest_revisions
WITH entries AS (
    SELECT 1 AS sign, partner_id, order_date, order_total, platform_commission FROM latest_revisions
    UNION ALL
    SELECT -1, partner_id, order_date, order_total, platform_commission FROM latest_copies
    WHERE order_id IN (SELECT order_id FROM latest_revisions)
)
SELECT
    partner_id, date_trunc('month', order_date)::DATE AS month,
    sum(sign)::BIGINT AS order_delta,
    sum(sign * coalesce(order_total, 0)::DECIMAL(28, 2)) AS revenue_delta,
    sum(sign * coalesce(platform_commission, 0)::DECIMAL(28, 2)) AS commission_delta
FROM entries
GROUP BY partner_id, month
HAVING order_delta <> 0 OR revenue_delta <> 0 OR commission_delta <> 0
