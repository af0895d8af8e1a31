-- uses: delivery_runs
WITH ranked AS (
    SELECT
        run.load_no, customer_id,
        percent_rank() OVER (PARTITION BY run.load_no ORDER BY if(count(date) = count(*), max(date), NULL)) AS recency,
        percent_rank() OVER (PARTITION BY run.load_no ORDER BY count(order_id)) AS frequency,
        percent_rank() OVER (PARTITION BY run.load_no ORDER BY sum(gmv)) AS monetary
    FROM delivery_runs AS run JOIN raw_orders AS record ON record.load_no <= run.load_no
    GROUP BY run.load_no, customer_id
), tiers AS (
    SELECT
        load_no, customer_id,
        ['Churned', 'Dormant', 'Active'][1 + (recency >= 0.3)::INT + (recency >= 0.7)::INT] AS activity_status,
        ['One-Time Buyers', 'Regular Buyers', 'Power Buyers']
            [1 + (frequency >= 0.3)::INT + (frequency >= 0.7)::INT] AS frequency_segment,
        ['Bargain Shoppers', 'Mid-Tier Customers', 'High-Value Customers']
            [1 + (monetary >= 0.3)::INT + (monetary >= 0.7)::INT] AS monetary_segment
    FROM ranked
), changes AS (
    SELECT * FROM tiers
    QUALIFY [activity_status, frequency_segment, monetary_segment] IS DISTINCT FROM
        lag([activity_status, frequency_segment, monetary_segment]) OVER (PARTITION BY customer_id ORDER BY load_no)
)
SELECT
    customer_id, load_no AS from_load, lead(load_no) OVER (PARTITION BY customer_id ORDER BY load_no) AS to_load,
    activity_status, frequency_segment, monetary_segment
FROM changes
