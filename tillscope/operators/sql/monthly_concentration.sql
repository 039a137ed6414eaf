-- How strongly each month's revenue depends on a few customers.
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
placed AS (
    SELECT month, spent, count(*) OVER m AS n, sum(spent) OVER m AS whole,
        row_number() OVER (m ORDER BY spent) AS i,
        CASE WHEN rank() OVER (m ORDER BY spent DESC) < 11 THEN spent END AS top,
        sum(spent) OVER (m ORDER BY spent DESC, customer_id) - spent AS ahead
    FROM active
    WHERE spent > 0
    WINDOW m AS (PARTITION BY month)
)
SELECT month, n AS buyers, whole::DECIMAL(20, 2) AS revenue,
    ((sum(top) * 10000000)::HUGEINT
        // nullif(whole * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS top_10_percent,
    count(*) FILTER (ahead * 2 < whole) AS buyers_for_half,
    ((sum((2 * i - n - 1) * spent) * 10000000)::HUGEINT
        // (n * whole * 100)::HUGEINT * 0.00001)::DECIMAL(5, 4) AS gini
FROM placed
GROUP BY month, n, whole
