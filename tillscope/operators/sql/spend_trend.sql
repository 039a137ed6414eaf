-- The slope and steadiness of each regular customer's monthly spend.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
active AS (
    SELECT customer_id, month, sum(amount) AS spent FROM purchase GROUP BY ALL
),
points AS (
    SELECT customer_id, 12 * year(month) + month(month) AS x, spent AS y,
        spent > lag(spent) OVER own AS rose, x - row_number() OVER own AS run
    FROM active
    WINDOW own AS (PARTITION BY customer_id ORDER BY month)
),
fits AS (
    SELECT customer_id, count(*) AS n, bool_and(rose) AS always_rising, max(run_length) AS streak,
        count(*) * sum(x * y) - sum(x)::BIGINT * sum(y) AS rise,
        count(*) * sum(x * x) - sum(x) * sum(x) AS spread
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, run) AS run_length FROM points)
    GROUP BY ALL
)
SELECT customer_id, n::INTEGER AS active_months,
    ((rise * 1000)::HUGEINT // nullif(spread, 0) * 0.001)::DECIMAL(20, 2) AS monthly_slope,
    always_rising, streak::INTEGER AS longest_streak
FROM fits
WHERE n >= 3
