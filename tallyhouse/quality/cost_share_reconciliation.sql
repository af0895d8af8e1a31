-- uses: cleaned_records
WITH rules AS (
    SELECT *, 'discount_split' AS rule_name, coalesce(discount, 0) AS expected,
        coalesce(platform_discount_share, 0) + coalesce(merchant_discount_share, 0) AS actual
    FROM cleaned_records
    UNION ALL
    SELECT *, 'cashback_split', coalesce(cashback_gained, 0),
        coalesce(platform_cashback_share, 0) + coalesce(merchant_cashback_share, 0)
    FROM cleaned_records
    UNION ALL
    SELECT *, 'cashback_remaining', coalesce(cashback_gained, 0), coalesce(cashback_remaining, 0)
    FROM cleaned_records
    WHERE coalesce(cashback_remaining, 0) > coalesce(cashback_gained, 0)
)
SELECT index_id, rule_name, order_id, partner_id, expected, actual, actual - expected AS difference
FROM rules
WHERE actual <> expected
