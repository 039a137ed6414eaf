-- The stored and incoming rows whose customer or order is neither stored nor incoming.
WITH known_customers AS (
    SELECT customer_id FROM shop_customers UNION SELECT customer_id FROM incoming_customers
),
known_orders AS (
    SELECT order_id FROM shop_orders UNION SELECT order_id FROM incoming_orders
),
unmatched (source_table, row_id, missing_id) AS (
    SELECT 'shop_orders', order_id, customer_id
    FROM shop_orders ANTI JOIN known_customers USING (customer_id)
    UNION ALL
    SELECT 'incoming_orders', arrival_id, customer_id
    FROM incoming_orders ANTI JOIN known_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_order_items', order_item_id, order_id
    FROM shop_order_items ANTI JOIN known_orders USING (order_id)
    UNION ALL
    SELECT 'incoming_order_items', arrival_id, order_id
    FROM incoming_order_items ANTI JOIN known_orders USING (order_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
