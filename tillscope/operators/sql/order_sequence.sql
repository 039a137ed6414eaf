-- Every order with its place in its customer's history.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_id, customer_id, order_date, row_number() OVER own AS order_number,
    (order_date - lag(order_date) OVER own)::INTEGER AS days_since_previous,
    (sum(amount) OVER own)::DECIMAL(20, 2) AS running_revenue,
    count(*) OVER (
        PARTITION BY customer_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 60 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS orders_prior_60d
FROM purchase
WINDOW own AS (PARTITION BY customer_id ORDER BY order_date, order_id)
