-- How many customers have one, two, and three or more orders.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
)
SELECT count(if(n = 1, 1, NULL)) AS one_order_customers,
    count(if(n = 2, 1, NULL)) AS two_order_customers,
    count(if(n > 2, 1, NULL)) AS three_plus_order_customers
FROM buyer
