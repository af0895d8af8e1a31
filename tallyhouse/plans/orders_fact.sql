-- uses: cleaned_records
SELECT
    order_id, order_date, order_total, customer_id, partner_id, zone, cuisine, campaign_name, discount,
    discount_percentage, cashback_gained, cashback_remaining, cashback_redeemed, platform_commission,
    platform_discount_share, merchant_discount_share, platform_cashback_share, merchant_cashback_share
FROM cleaned_records
