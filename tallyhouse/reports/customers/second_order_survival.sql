-- uses: customer_histories
WITH customers AS (
    SELECT
        first_order.campaign_name AS acquisition_campaign,
        min(later.order_date) AS second_day,
        date_diff('day', first_order.order_date, coalesce(second_day, (SELECT max(order_date) FROM customer_histories)))
            AS days
    FROM customer_histories AS first_order
    LEFT JOIN customer_histories AS later
        ON later.customer_id = first_order.customer_id AND later.order_date > first_order.order_date
    WHERE first_order.place = 1
    GROUP BY first_order.customer_id, first_order.campaign_name, first_order.order_date
), steps AS (
    SELECT
        acquisition_campaign, days, count(*) AS customers, count(second_day) AS returned,
        sum(count(*)) OVER (PARTITION BY acquisition_campaign ORDER BY days DESC) AS at_risk
    FROM customers
    GROUP BY acquisition_campaign, days
), curves AS (
    SELECT *, round(1 - product(1 - returned / at_risk) OVER so_far, 12) AS share_back
    FROM steps
    WINDOW so_far AS (PARTITION BY acquisition_campaign ORDER BY days)
)
SELECT
    acquisition_campaign,
    sum(customers)::BIGINT AS customers,
    sum(returned)::BIGINT AS returned,
    if(max(days) >= 7 OR bool_and(returned = customers), coalesce(max(share_back) FILTER (days <= 7), 0), NULL)
        AS back_within_7d,
    if(max(days) >= 30 OR bool_and(returned = customers), coalesce(max(share_back) FILTER (days <= 30), 0), NULL)
        AS back_within_30d,
    if(max(days) >= 90 OR bool_and(returned = customers), coalesce(max(share_back) FILTER (days <= 90), 0), NULL)
        AS back_within_90d,
    (min(days) FILTER (share_back >= 0.5))::INT AS median_days
FROM curves
GROUP BY acquisition_campaign
