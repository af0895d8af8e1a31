-- Every source record, cleaned, with the load that brought it.
SELECT
    index_id, order_id, date AS order_date, customer_id, zone, cuisine, store_name, branch_name,
    md5(store_name || branch_name) AS partner_id,
    promo_id,
    promo_name AS campaign_name,
    CASE WHEN regexp_full_match(cashback_expiration_date, '\d{4}-\d\d-\d\d') AND cashback_expiration_date >= '0001'
         THEN try_cast(cashback_expiration_date AS DATE) END AS cashback_expiration_date,
    gmv::DECIMAL(18, 2) AS order_total,
    cashback_gained,
    cashback_remaining_snapshot AS cashback_remaining,
    cashback_redeemed,
    discount,
    CASE WHEN gmv > 0 THEN 100 * discount::DOUBLE / gmv::DOUBLE ELSE 0 END AS discount_percentage,
    platform_commission, platform_discount_share, merchant_discount_share,
    platform_cashback_share, merchant_cashback_share, load_no
FROM raw_orders
