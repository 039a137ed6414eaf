-- The ten known customers who spent the most.
SELECT customer_id, any_value(customer_name) AS customer_name,
    sum(order_amount)::DECIMAL(20, 2) AS total_spent
FROM shop_orders
JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY 3 DESC NULLS FIRST, 1
LIMIT 10
