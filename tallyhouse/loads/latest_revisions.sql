-- The winning revision of every revised order, with the number of its versions.
SELECT
    order_id, index_id, revised_at,
    count(*) OVER (PARTITION BY order_id) AS versions,
    date AS order_date, customer_id, md5(store_name || branch_name) AS partner_id,
    gmv::DECIMAL(18, 2) AS order_total, platform_commission, cashback_remaining_snapshot AS cashback_remaining
FROM (SELECT DISTINCT * FROM order_revisions WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revised_at DESC NULLS LAST, index_id DESC) = 1
