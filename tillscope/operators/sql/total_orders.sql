-- The number of orders.
SELECT count(order_id) AS total_orders FROM shop_orders
