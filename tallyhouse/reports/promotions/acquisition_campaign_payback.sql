-- uses: customer_histories
WITH aged AS (
    SELECT
        customer_id,
        first(campaign_name) OVER history AS acquisition_campaign,
        date_diff('day', first(order_date) OVER history, order_date)::INT AS age,
        coalesce(platform_commission, 0) AS commission,
        coalesce(platform_discount_share, 0) + coalesce(platform_cashback_share, 0) AS spend
    FROM customer_histories
    WINDOW history AS (PARTITION BY customer_id ORDER BY place)
), margins AS (
    SELECT *, sum(commission - spend) OVER (PARTITION BY acquisition_campaign ORDER BY age) AS margin FROM aged
), outlooks AS (
    SELECT *, min(margin) OVER (PARTITION BY acquisition_campaign ORDER BY age DESC) AS worst_ahead FROM margins
)
SELECT
    acquisition_campaign,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (age > 0) AS repeat_customers,
    sum(commission) AS cltv,
    sum(spend) AS platform_spend,
    min(age) FILTER (worst_ahead >= 0) AS payback_days
FROM outlooks
GROUP BY acquisition_campaign
