-- How long customers take to buy a second time.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'
),
waits AS (
    SELECT days[2] IS NOT NULL AS back, coalesce(days[2], DATE '2025-12-31') - days[1] AS wait
    FROM (SELECT list_sort(list(DISTINCT order_date)) AS days FROM purchase GROUP BY customer_id)
),
steps AS (
    SELECT wait::INTEGER AS duration_days,
        (SELECT count(*) FROM waits AS other WHERE other.wait >= waits.wait) AS still_waiting,
        count(*) AS returned_customers
    FROM waits
    WHERE back
    GROUP BY wait
)
SELECT *, product(1 - returned_customers / still_waiting) OVER (ORDER BY duration_days) AS survival
FROM steps
