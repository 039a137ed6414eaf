-- The keys that would be null or repeated if all incoming rows were stored.
WITH keys (table_name, row_key, is_new) AS (
    SELECT 'customers', customer_id, false FROM shop_customers
    UNION ALL SELECT 'customers', customer_id, true FROM incoming_customers
    UNION ALL SELECT 'orders', order_id, false FROM shop_orders
    UNION ALL SELECT 'orders', order_id, true FROM incoming_orders
    UNION ALL SELECT 'order_items', order_item_id, false FROM shop_order_items
    UNION ALL SELECT 'order_items', order_item_id, true FROM incoming_order_items
)
SELECT table_name, row_key, count(*) AS row_count, count(*) FILTER (is_new) AS incoming_rows
FROM keys
GROUP BY table_name, row_key
HAVING row_key IS NULL OR count(*) > 1
