-- Revenue, orders and buyers by month, city and payment method, with subtotals.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH located AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
)
SELECT grouping(month) = 0 AS by_month, grouping(city) = 0 AS by_city,
    grouping(payment_method) = 0 AS by_method, month, city, payment_method,
    count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
    sum(order_amount)::DECIMAL(20, 2) AS revenue,
    ((sum(order_amount) * 1000)::HUGEINT
        // nullif(count(order_amount), 0) * 0.001)::DECIMAL(20, 2) AS avg_order_value
FROM located
GROUP BY CUBE (month, city, payment_method)
HAVING count(*) > 0
