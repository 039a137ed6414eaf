-- Mean lifetime value in each band of first-month spend.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
purchase AS (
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
starter AS (
    SELECT customer_id, sum(amount) AS opening FROM aged WHERE age = 0 GROUP BY ALL
)
SELECT CASE WHEN opening < 1000 THEN 'low' WHEN opening <= 3000 THEN 'mid' ELSE 'high' END
        || '_first_spend' AS first_purchase_quality,
    ((sum(spent) * 1000)::HUGEINT
        // nullif(count(spent), 0) * 0.001)::DECIMAL(20, 2) AS avg_lifetime_value
FROM starter
JOIN buyer USING (customer_id)
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST, 1
