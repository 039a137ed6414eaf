-- Each known customer's orders, revenue, first and last date and first-month spend.
WITH own AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM shop_orders
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS order_count, sum(order_amount)::DECIMAL(20, 2) AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (sum(order_amount) FILTER (order_date <= last_day(first_day)))::DECIMAL(20, 2)
        AS first_month_spend
FROM own
GROUP BY ALL
