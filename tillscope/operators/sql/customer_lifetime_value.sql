-- Each customer's order count, mean order and spend to date.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
SELECT customer_id, count(order_id) AS total_orders,
    ((sum(order_amount) * 1000)::HUGEINT
        // nullif(count(order_amount), 0) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    sum(order_amount)::DECIMAL(20, 2) AS lifetime_value
FROM shop_orders
GROUP BY ALL
ORDER BY 4 DESC NULLS FIRST, 1 NULLS LAST
