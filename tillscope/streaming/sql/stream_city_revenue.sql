-- Each city's orders, revenue and share in each month.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH cells AS (
    SELECT date_trunc('month', order_date)::DATE AS month, city, count(*) AS order_count,
        sum(order_amount) AS sales
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, city, order_count, sales::DECIMAL(20, 2) AS revenue,
    ((sales * 10000000)::HUGEINT
        // nullif(whole * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS revenue_percent
FROM (SELECT *, sum(sales) OVER (PARTITION BY month) AS whole FROM cells)
