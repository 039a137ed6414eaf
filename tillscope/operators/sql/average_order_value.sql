-- The mean amount of an order.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
SELECT ((sum(order_amount) * 1000)::HUGEINT
    // nullif(count(order_amount), 0) * 0.001)::DECIMAL(20, 2) AS avg_order_value
FROM shop_orders
