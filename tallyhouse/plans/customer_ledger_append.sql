-- uses: records_past_strict_mark
SELECT
    index_id, run_no, customer_id, order_date,
    sum(order_total) OVER so_far AS running_gross_revenue,
    sum(platform_commission) OVER so_far AS running_cltv,
    count(order_id) OVER so_far AS running_total_orders,
    first(campaign_name) OVER so_far AS acquisition_campaign,
    min(order_date) OVER in_run AS first_order_date,
    max(order_date) OVER in_run AS last_order_date,
    date_diff('day', lag(order_date) OVER so_far, order_date)::INT AS days_since_last_order
FROM records_past_strict_mark
WINDOW
    in_run AS (PARTITION BY run_no, customer_id),
    so_far AS (PARTITION BY run_no, customer_id ORDER BY order_date, order_id, index_id)
