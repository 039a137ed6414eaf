-- How many customers flagged at past month ends came back within 90 days anyway.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cutoffs AS (
    SELECT last_day(month) AS cutoff
    FROM generate_series(DATE '2023-01-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS months (month)
),
known AS (
    SELECT cutoff, customer_id, sum(amount) FILTER (order_date <= cutoff) AS spent,
        cutoff - max(order_date) FILTER (order_date <= cutoff) AS idle,
        max(order_date) > cutoff AS back
    FROM cutoffs
    JOIN purchase ON order_date <= cutoff + 90
    GROUP BY cutoff, customer_id
    HAVING spent IS NOT NULL
),
judged AS (
    SELECT *, idle > 60 AND spent * count(*) OVER day > sum(spent) OVER day AS flagged
    FROM known
    WINDOW day AS (PARTITION BY cutoff)
)
SELECT cutoff AS cutoff_date, count(customer_id) AS customer_count,
    count(*) FILTER (flagged) AS flagged_customers,
    coalesce(sum(spent) FILTER (flagged), 0)::DECIMAL(20, 2) AS flagged_revenue,
    count(*) FILTER (flagged AND back) AS came_back,
    (came_back * 100000
        // nullif(flagged_customers, 0) * 0.001)::DECIMAL(20, 2) AS came_back_percent
FROM cutoffs
LEFT JOIN judged USING (cutoff)
GROUP BY cutoff
