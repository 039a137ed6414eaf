-- Totals per account, which a trip through CSV must not change.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
lines AS (
    SELECT customer_id, count(*) AS line_count
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, customer_name, signup_date, city, coalesce(n, 0) AS order_count,
    spent::DECIMAL(20, 2) AS revenue, coalesce(line_count, 0) AS line_count
FROM shop_customers
LEFT JOIN buyer USING (customer_id)
LEFT JOIN lines USING (customer_id)
