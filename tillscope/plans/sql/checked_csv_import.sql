-- The faults of two exports, without and with the incoming rows, and what is stored after each.
WITH sent (is_incoming, table_name, id, parent_id, day, quantity, money, too_long) AS (
    SELECT false, 'customers', customer_id, NULL, signup_date::TEXT, NULL, NULL,
        length(customer_name) > 50 OR length(city) > 30
    FROM shop_customers
    UNION ALL
    SELECT true, 'customers', customer_id, NULL, signup_date, NULL, NULL,
        length(customer_name) > 50 OR length(city) > 30
    FROM incoming_customers
    UNION ALL
    SELECT false, 'orders', order_id, customer_id, order_date::TEXT, NULL, order_amount::TEXT,
        length(payment_method) > 20
    FROM shop_orders
    UNION ALL
    SELECT true, 'orders', order_id, customer_id, order_date, NULL, order_amount,
        length(payment_method) > 20
    FROM incoming_orders
    UNION ALL
    SELECT false, 'order_items', order_item_id, order_id, NULL, quantity::TEXT, price::TEXT,
        length(product_category) > 30
    FROM shop_order_items
    UNION ALL
    SELECT true, 'order_items', order_item_id, order_id, NULL, quantity, price,
        length(product_category) > 30
    FROM incoming_order_items
),
parts AS (
    SELECT unnest(['current', 'extended']) AS export_name, table_name, parent_name
    FROM (VALUES ('customers', NULL), ('orders', 'customers'), ('order_items', 'orders'))
        AS tables (table_name, parent_name)
),
exported AS (
    FROM parts JOIN sent USING (table_name) WHERE export_name = 'extended' OR NOT is_incoming
),
judged AS (
    SELECT export_name, table_name,
        id IS NULL OR count(*) OVER (PARTITION BY export_name, table_name, id) > 1 AS bad_key,
        parent_id IS NOT NULL AND NOT EXISTS (
            FROM exported AS parent
            WHERE parent.export_name = child.export_name AND parent.table_name = child.parent_name
                AND parent.id = child.parent_id
        ) AS orphan,
        too_long
        OR NOT regexp_full_match(day, ' *\d{4}-\d\d-\d\d *') OR day LIKE '%0000-%'
        OR day IS NOT NULL AND try_cast(trim(day) AS DATE) IS NULL
        OR quantity IS NOT NULL
            AND try_cast(regexp_extract(quantity, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
        OR money IS NOT NULL AND try_cast(round(try_cast(
            regexp_extract(money, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1)
            AS DECIMAL(38, 3)), 2) AS DECIMAL(10, 2)) IS NULL AS misfit
    FROM exported AS child
),
counted AS (
    SELECT export_name, table_name, count(bad_key) AS input_rows,
        count(*) FILTER (bad_key) AS bad_keys, count(*) FILTER (orphan) AS orphans,
        count(*) FILTER (misfit) AS misfits
    FROM parts LEFT JOIN judged USING (export_name, table_name)
    GROUP BY export_name, table_name
),
decided AS (
    SELECT *, sum(bad_keys + orphans + misfits) OVER (PARTITION BY export_name) = 0 AS accepted
    FROM counted
)
SELECT * EXCLUDE (accepted),
    coalesce(last_value(if(accepted, input_rows, NULL) IGNORE NULLS)
        OVER (PARTITION BY table_name ORDER BY export_name), 0) AS stored_rows
FROM decided
