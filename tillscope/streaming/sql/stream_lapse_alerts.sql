-- Every run of purchases that was followed by more than 60 idle days.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
paced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
        AS gap
    FROM purchase
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY customer_id ORDER BY order_date)
        AS spell
    FROM paced
)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end,
    max(order_date) + 61 AS lapsed_on, count(*) AS order_count,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM numbered
GROUP BY customer_id, spell
HAVING lapsed_on <= (SELECT max(order_date) FROM purchase)
