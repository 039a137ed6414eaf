-- The state in which the change log leaves each order.
WITH latest AS (
    SELECT *
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id, change_id AS last_change_id, changed_at AS last_changed_at,
    change_type = 'delete' AS deleted,
    if(deleted, NULL, customer_id) AS customer_id,
    if(deleted, NULL, order_date) AS order_date,
    if(deleted, NULL, order_amount) AS order_amount,
    if(deleted, NULL, payment_method) AS payment_method
FROM latest
