-- Each customer's first buying month and what they spent in it.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        order_amount AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
aged AS (
    SELECT *, min(month) OVER own AS cohort, datediff('month', min(month) OVER own, month) AS age
    FROM purchase
    WINDOW own AS (PARTITION BY customer_id)
)
SELECT customer_id, month AS first_month, sum(amount)::DECIMAL(20, 2) AS first_month_spend
FROM aged
WHERE age = 0
GROUP BY ALL
