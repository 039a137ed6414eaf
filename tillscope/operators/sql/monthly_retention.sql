-- The share of each month's buyers who also bought in the month before.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH active AS (
    SELECT DISTINCT customer_id AS buyer, date_trunc('month', order_date)::DATE AS month
    FROM shop_orders
),
counted AS (
    SELECT month, count(buyer) AS buyers, count(buyer) FILTER (absence = 1) AS stayed
    FROM (
        SELECT *, datediff('month', lag(month) OVER own, month) AS absence
        FROM active
        WINDOW own AS (PARTITION BY buyer ORDER BY month)
    )
    GROUP BY ALL
)
SELECT month,
    (stayed * 100000 // nullif(buyers, 0) * 0.001)::DECIMAL(20, 2) AS retention_rate_percent
FROM counted
ORDER BY month NULLS LAST
