-- The customer-months that differ between rollups built before and after the change log.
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
),
versions AS (
    SELECT *, false AS is_new FROM shop_orders UNION ALL SELECT *, true FROM merged
)
SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
    count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
    coalesce(sum(order_amount) FILTER (NOT is_new), 0)::DECIMAL(20, 2) AS old_revenue,
    coalesce(sum(order_amount) FILTER (is_new), 0)::DECIMAL(20, 2) AS new_revenue
FROM versions
GROUP BY 1, 2
HAVING old_orders <> new_orders OR old_revenue <> new_revenue
