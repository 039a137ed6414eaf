-- Size, mean lifetime value and total revenue of retained and one-time customers.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
)
SELECT if(n = 1, 'one_time_customer', 'retained_customer') AS customer_type,
    count(n) AS customer_count,
    ((sum(spent) * 1000)::HUGEINT // nullif(count(spent), 0) * 0.001)::DECIMAL(20, 2) AS avg_clv,
    sum(spent)::DECIMAL(20, 2) AS total_revenue
FROM buyer
GROUP BY ALL
