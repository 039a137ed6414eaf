-- The orders that were likely submitted more than once.
SELECT customer_id, order_date, order_amount, payment_method, min(order_id) AS first_order_id,
    count(*) AS submissions, (sum(order_amount) - order_amount)::DECIMAL(20, 2) AS excess_revenue
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_amount IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
