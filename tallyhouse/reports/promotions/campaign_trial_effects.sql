WITH orders AS (
    SELECT * FROM trial_orders QUALIFY order_id IS NULL OR index_id = max(index_id) OVER (PARTITION BY order_id)
), customers AS (
    SELECT trial.*, count(orders.index_id) AS orders, coalesce(sum(platform_commission), 0)::DOUBLE AS commission
    FROM (SELECT DISTINCT campaign_name, customer_id, held_out, start_date, end_date FROM campaign_trials) AS trial
    LEFT JOIN orders ON orders.customer_id = trial.customer_id AND date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT
    campaign_name,
    count(*) FILTER (NOT held_out) AS offered,
    count(*) FILTER (held_out) AS withheld,
    avg(orders) FILTER (NOT held_out) - avg(orders) FILTER (held_out) AS extra_orders,
    sqrt(var_samp(orders) FILTER (NOT held_out) / offered + var_samp(orders) FILTER (held_out) / withheld)
        AS extra_orders_error,
    avg(commission) FILTER (NOT held_out) - avg(commission) FILTER (held_out) AS extra_commission,
    sqrt(var_samp(commission) FILTER (NOT held_out) / offered + var_samp(commission) FILTER (held_out) / withheld)
        AS extra_commission_error,
    coalesce(abs(extra_orders) > 2 * extra_orders_error, false) AS is_clear
FROM customers
GROUP BY campaign_name
