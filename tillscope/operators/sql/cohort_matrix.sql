-- Retention rate and cumulative value per customer for every cohort and age.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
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
),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS size,
        unnest(range(datediff('month', cohort, (SELECT max(month) FROM aged)) + 1)) AS age
    FROM aged
    GROUP BY cohort
),
cells AS (
    SELECT cohort, age, size, count(DISTINCT customer_id) AS buyers,
        coalesce(sum(amount), 0) AS sales
    FROM grid
    LEFT JOIN aged USING (cohort, age)
    GROUP BY ALL
)
SELECT cohort AS cohort_month, age::INTEGER AS months_since, size AS cohort_size,
    buyers AS active_customers, sales::DECIMAL(20, 2) AS revenue,
    (buyers * 100000 // nullif(size, 0) * 0.001)::DECIMAL(20, 2) AS retention_percent,
    (((sum(sales) OVER (PARTITION BY cohort ORDER BY age)) * 1000)::HUGEINT
        // nullif(size, 0) * 0.001)::DECIMAL(20, 2) AS cumulative_value
FROM cells
