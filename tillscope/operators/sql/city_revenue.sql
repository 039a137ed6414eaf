-- Each city's revenue and share of the total.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH located AS (
    SELECT city, order_amount FROM shop_orders JOIN shop_customers USING (customer_id)
),
cities AS (
    SELECT city, sum(order_amount) AS sales, (SELECT sum(order_amount) FROM located) AS all_sales
    FROM located
    GROUP BY city
)
SELECT city, sales::DECIMAL(20, 2) AS revenue,
    ((sales * 10000000)::HUGEINT
        // nullif(all_sales * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS revenue_percent
FROM cities
ORDER BY sales DESC NULLS FIRST, city NULLS LAST
