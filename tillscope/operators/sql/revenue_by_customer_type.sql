-- Revenue split between repeat and one-time customers.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
)
SELECT if(n = 1, 'one_time_customer', 'repeat_customer') AS customer_type,
    sum(spent)::DECIMAL(20, 2) AS total_revenue
FROM buyer
GROUP BY ALL
