-- uses: records_past_strict_mark
SELECT
    index_id, run_no, partner_id, order_date,
    sum(order_total) OVER so_far AS running_gross_revenue,
    sum(order_total - platform_commission) OVER so_far AS running_partner_net_revenue,
    sum(platform_commission) OVER so_far AS running_platform_revenue,
    sum(cashback_redeemed) OVER so_far AS running_cashback_redeemed,
    sum(discount) OVER so_far AS running_total_discounts,
    count(order_id) OVER so_far AS running_total_orders,
    sum(platform_discount_share) OVER so_far AS running_platform_discount_cost,
    sum(merchant_discount_share) OVER so_far AS running_partner_discount_cost,
    sum(platform_cashback_share) OVER so_far AS running_platform_cashback_cost,
    sum(merchant_cashback_share) OVER so_far AS running_partner_cashback_cost
FROM records_past_strict_mark
WINDOW so_far AS (PARTITION BY run_no, partner_id ORDER BY order_date, order_id, index_id)
