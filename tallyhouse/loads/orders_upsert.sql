-- uses: latest_copies, latest_revisions
WITH stored AS (SELECT * FROM latest_copies WHERE order_id IS NOT NULL)
SELECT
    order_id, if(order_id IN (SELECT order_id FROM stored), 'updated', 'inserted') AS action, index_id, revised_at,
    order_date, customer_id, partner_id, order_total, platform_commission, cashback_remaining
FROM latest_revisions
UNION ALL
SELECT
    order_id, 'kept', index_id, NULL,
    order_date, customer_id, partner_id, order_total, platform_commission, cashback_remaining
FROM stored
WHERE order_id NOT IN (SELECT order_id FROM latest_revisions)
