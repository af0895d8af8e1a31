-- uses: orders_clean
SELECT 1 AS layout, * EXCLUDE (cuisine), NULL::VARCHAR AS channel FROM orders_clean
UNION ALL
SELECT
    2, index_id, order_id, date, customer_id, zone, store_name, branch_name, md5(store_name || branch_name),
    promo_id, promo_name,
    CASE WHEN regexp_full_match(cashback_expiration_date, '\d{4}-\d\d-\d\d') AND cashback_expiration_date >= '0001'
         THEN try_cast(cashback_expiration_date AS DATE) END,
    gmv, cashback_gained, cashback_remaining_snapshot, cashback_redeemed, discount,
    CASE WHEN gmv > 0 THEN 100 * discount::DOUBLE / gmv::DOUBLE ELSE 0 END,
    platform_commission, platform_discount_share, merchant_discount_share,
    platform_cashback_share, merchant_cashback_share, channel
FROM raw_orders_v2
WHERE date >= (SELECT coalesce(max(date), DATE '1900-01-01') FROM raw_orders)
