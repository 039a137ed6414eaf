-- The revenue of each calendar month.
SELECT date_trunc('month', order_date)::DATE AS month,
    sum(order_amount)::DECIMAL(20, 2) AS monthly_revenue
FROM shop_orders
GROUP BY ALL
ORDER BY month NULLS LAST
