-- The customers whose monthly spend rose at least once.
WITH active AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(order_amount) AS spent
    FROM shop_orders
    GROUP BY ALL
)
SELECT DISTINCT customer_id
FROM active
QUALIFY spent < lead(spent) OVER (PARTITION BY customer_id ORDER BY month NULLS LAST)
