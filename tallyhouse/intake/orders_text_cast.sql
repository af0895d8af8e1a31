-- uses: orders_text_quarantine
SELECT
    index_id, order_id, try_cast(trim(date)[:10] AS DATE) AS order_date, customer_id,
    zone, cuisine, store_name, branch_name, md5(store_name || branch_name) AS partner_id,
    promo_id, promo_name AS campaign_name,
    try_cast(trim(cashback_expiration_date)[:10] AS DATE) AS cashback_expiration_date,
    try_cast(gmv AS DECIMAL(18, 2)) AS order_total,
    try_cast(cashback_gained AS DECIMAL(10, 2)) AS cashback_gained,
    try_cast(cashback_remaining_snapshot AS DECIMAL(10, 2)) AS cashback_remaining,
    try_cast(cashback_redeemed AS DECIMAL(10, 2)) AS cashback_redeemed,
    try_cast(discount AS DECIMAL(10, 2)) AS discount,
    if(try_cast(gmv AS DOUBLE) > 0, 100 * try_cast(record.discount AS DOUBLE) / try_cast(gmv AS DOUBLE), 0)
        AS discount_percentage,
    try_cast(platform_commission AS DECIMAL(10, 2)) AS platform_commission,
    try_cast(platform_discount_share AS DECIMAL(10, 2)) AS platform_discount_share,
    try_cast(merchant_discount_share AS DECIMAL(10, 2)) AS merchant_discount_share,
    try_cast(platform_cashback_share AS DECIMAL(10, 2)) AS platform_cashback_share,
    try_cast(merchant_cashback_share AS DECIMAL(10, 2)) AS merchant_cashback_share
FROM raw_orders_text AS record
WHERE index_id NOT IN (SELECT index_id FROM orders_text_quarantine)
