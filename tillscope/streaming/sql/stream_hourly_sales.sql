-- New orders per payment method in one-hour windows that start every quarter hour.
WITH intake AS (
    SELECT *, unnest([0, 15, 30, 45]) AS lead_minutes
    FROM (SELECT DISTINCT * FROM order_changes WHERE change_type = 'insert')
)
SELECT time_bucket(INTERVAL 15 MINUTES, changed_at) - to_minutes(lead_minutes) AS window_start,
    payment_method, count(*) AS order_count, sum(order_amount)::DECIMAL(20, 2) AS revenue
FROM intake
GROUP BY ALL
