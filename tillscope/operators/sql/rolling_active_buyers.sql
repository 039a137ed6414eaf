-- Day by day, the buyers of the last 1, 7, 30 and 60 days.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
echo AS (
    SELECT customer_id, amount, age, order_date + age::INTEGER AS day
    FROM (SELECT *, unnest(range(60)) AS age FROM purchase)
)
SELECT day AS order_date,
    count(DISTINCT customer_id) FILTER (age < 1) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (age < 7) AS buyers_7d,
    count(DISTINCT customer_id) FILTER (age < 30) AS buyers_30d,
    count(DISTINCT customer_id) FILTER (age < 60) AS buyers_60d,
    (sum(amount) FILTER (age < 30))::DECIMAL(20, 2) AS revenue_30d
FROM echo
GROUP BY day
HAVING min(age) = 0
