-- What an empty store holds after the shop tables are loaded into it, all or nothing.
WITH audit (table_name, input_rows, bad_rows, amount) AS (
    SELECT 'customers', count(*), count(*) FILTER (is_bad), sum(NULL::DECIMAL(10, 2))
    FROM (
        SELECT *, customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1
            OR length(customer_name) > 50 OR length(city) > 30 AS is_bad
        FROM shop_customers
    )
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (is_bad), sum(order_amount)
    FROM (
        SELECT *, order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1
            OR customer_id IS NOT NULL
                AND customer_id NOT IN (
                    SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL
                )
            OR length(payment_method) > 20 AS is_bad
        FROM shop_orders
    )
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (is_bad), sum(price)
    FROM (
        SELECT *, order_item_id IS NULL OR count(*) OVER (PARTITION BY order_item_id) > 1
            OR order_id IS NOT NULL
                AND order_id NOT IN (
                    SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                )
            OR length(product_category) > 30 AS is_bad
        FROM shop_order_items
    )
)
SELECT table_name, input_rows, bad_rows,
    if(max(bad_rows) OVER () = 0, input_rows, 0) AS stored_rows,
    if(max(bad_rows) OVER () = 0, amount, NULL)::DECIMAL(20, 2) AS stored_amount
FROM audit
