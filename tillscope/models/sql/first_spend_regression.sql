-- For each cohort, the least-squares line of next-year revenue on first-month spend.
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
point AS (
    SELECT cohort, sum(amount) FILTER (age = 0) AS x,
        coalesce(sum(amount) FILTER (age BETWEEN 1 AND 12), 0) AS y
    FROM aged
    WHERE cohort <= DATE '2024-12-01'
    GROUP BY cohort, customer_id
)
SELECT cohort AS cohort_month, count(*) AS customer_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM point
GROUP BY cohort
