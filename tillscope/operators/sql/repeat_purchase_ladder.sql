-- At which of their first ten orders customers drop off.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        order_amount AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
step AS (
    SELECT row_number() OVER own AS place, amount, lead(order_date) OVER own - order_date AS gap
    FROM purchase
    WINDOW own AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT place::INTEGER AS stage, count(*) AS reached, count(gap) AS continued,
    (count(gap) * 100000 // nullif(count(*), 0) * 0.001)::DECIMAL(20, 2) AS continue_percent,
    ((sum(amount) * 1000)::HUGEINT
        // nullif(count(amount), 0) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    ((sum(gap) * 1000)::HUGEINT
        // nullif(count(gap), 0) * 0.001)::DECIMAL(20, 2) AS avg_days_to_next
FROM step
WHERE place <= 10
GROUP BY ALL
