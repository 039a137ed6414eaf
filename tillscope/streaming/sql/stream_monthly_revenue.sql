-- Orders, revenue and order value per month after all changes.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH latest AS (
    SELECT *
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
),
merged AS (
    SELECT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL
    SELECT order_id, customer_id, order_date, order_amount, payment_method
    FROM latest
    WHERE change_type <> 'delete'
)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
    sum(order_amount)::DECIMAL(20, 2) AS monthly_revenue,
    ((sum(order_amount) * 1000)::HUGEINT
        // nullif(count(order_amount), 0) * 0.001)::DECIMAL(20, 2) AS avg_order_value
FROM merged
GROUP BY ALL
