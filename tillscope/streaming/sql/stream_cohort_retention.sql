-- Active customers per first-order month and activity month, from dated orders.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
aged AS (
    SELECT *, min(month) OVER own AS cohort, datediff('month', min(month) OVER own, month) AS age
    FROM purchase
    WINDOW own AS (PARTITION BY customer_id)
)
SELECT cohort AS cohort_month, month AS activity_month, count(*) AS active_customers
FROM (SELECT DISTINCT customer_id, cohort, month FROM aged)
GROUP BY ALL
