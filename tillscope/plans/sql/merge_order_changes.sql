-- The orders after the change log has been applied.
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
SELECT * FROM merged
