-- Revenue per customer and active month.
SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
    sum(order_amount)::DECIMAL(20, 2) AS revenue
FROM shop_orders
GROUP BY ALL
