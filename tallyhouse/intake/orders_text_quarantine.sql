WITH fields AS (
    SELECT index_id, column_name, raw_value, trim(raw_value, ' ') AS text
    FROM raw_orders_text
    UNPIVOT (raw_value FOR column_name IN (
        date, cashback_expiration_date, gmv, platform_commission, cashback_gained, cashback_remaining_snapshot,
        discount, platform_discount_share, merchant_discount_share, cashback_redeemed,
        platform_cashback_share, merchant_cashback_share
    ))
), judged AS (
    SELECT
        index_id, column_name, raw_value,
        CASE
            WHEN text = '' THEN 'empty'
            WHEN column_name = 'cashback_expiration_date' AND text = '0' THEN NULL
            WHEN column_name LIKE '%date' THEN
                if(regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text >= '0001'
                   AND try_cast(text[:10] AS DATE) IS NOT NULL, NULL, 'bad_date')
            WHEN NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN 'bad_number'
            WHEN try_cast(text AS DECIMAL(38, 2)) IS NULL
                OR abs(try_cast(text AS DECIMAL(38, 2))) >= if(column_name = 'gmv', 10000000000000000, 100000000)
                THEN 'overflow'
        END AS reason
    FROM fields
)
SELECT * FROM judged WHERE reason IS NOT NULL
