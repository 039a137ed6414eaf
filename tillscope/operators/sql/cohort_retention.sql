-- Active customers per first-order month and activity month.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM shop_orders
    WHERE customer_id IS NOT NULL
)
SELECT cohort AS cohort_month, month AS activity_month, count(*) AS active_customers
FROM (SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active)
GROUP BY ALL
ORDER BY 1 NULLS LAST, 2 NULLS LAST
