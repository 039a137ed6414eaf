-- Returning customers in each band of first-month spend.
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
),
returner AS (
    SELECT sum(amount) FILTER (age = 0) AS opening
    FROM aged
    GROUP BY customer_id
    HAVING count(DISTINCT order_date) > 1
)
SELECT CASE WHEN opening < 1000 THEN 'low' WHEN opening <= 3000 THEN 'mid' ELSE 'high' END
        || '_spend' AS spend_segment,
    count(*) AS retained_customers
FROM returner
GROUP BY ALL
ORDER BY 2 DESC, 1
