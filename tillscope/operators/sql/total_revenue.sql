-- The revenue of all orders.
SELECT sum(order_amount)::DECIMAL(20, 2) AS total_revenue FROM shop_orders
