-- Order count, revenue and first and last order date of each customer.
SELECT customer_id, count(*) AS order_count, sum(order_amount)::DECIMAL(20, 2) AS revenue,
    count(order_date) AS dated_orders, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM shop_orders
GROUP BY ALL
