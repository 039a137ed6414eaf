-- The customers with more than one order.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
)
SELECT customer_id, n AS order_count FROM buyer WHERE n >= 2 ORDER BY n DESC, customer_id NULLS LAST
