-- The verdict on each incoming batch when batches are inserted whole, parents first.
WITH parsed_customers AS (
    SELECT *,
        CASE WHEN length(customer_name) <= 50 THEN customer_name END AS fit_name,
        CASE WHEN regexp_full_match(signup_date, ' *\d{4}-\d\d-\d\d *')
            AND signup_date NOT LIKE '%0000-%'
            THEN try_cast(trim(signup_date) AS DATE) END AS fit_date,
        CASE WHEN length(city) <= 30 THEN city END AS fit_city
    FROM incoming_customers
),
typed_customers AS (
    SELECT arrival_id, batch_id, customer_id,
        fit_name AS customer_name, fit_date AS signup_date, fit_city AS city,
        concat_ws(',',
            CASE WHEN sent.customer_name IS NOT NULL AND fit_name IS NULL
                THEN 'customer_name' END,
            CASE WHEN sent.signup_date IS NOT NULL AND fit_date IS NULL
                THEN 'signup_date' END,
            CASE WHEN sent.city IS NOT NULL AND fit_city IS NULL
                THEN 'city' END
        ) AS bad_columns
    FROM parsed_customers AS sent
),
judged_customers AS (
    SELECT *, NOT bool_or(is_bad) OVER (PARTITION BY batch_id) AS accepted
    FROM (
        SELECT *, customer_id IS NULL OR bad_columns <> ''
            OR customer_id IN (SELECT customer_id FROM shop_customers)
            OR row_number() OVER (PARTITION BY customer_id ORDER BY arrival_id) > 1 AS is_bad
        FROM typed_customers
    )
),
customers_after AS (
    SELECT customer_id FROM shop_customers
    UNION ALL
    SELECT customer_id FROM judged_customers WHERE accepted
),
parsed_orders AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, ' *\d{4}-\d\d-\d\d *')
            AND order_date NOT LIKE '%0000-%'
            THEN try_cast(trim(order_date) AS DATE) END AS fit_date,
        try_cast(round(try_cast(regexp_extract(order_amount, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1)
            AS DECIMAL(38, 3)), 2) AS DECIMAL(10, 2)) AS fit_amount,
        CASE WHEN length(payment_method) <= 20 THEN payment_method END AS fit_method
    FROM incoming_orders
),
typed_orders AS (
    SELECT arrival_id, batch_id, order_id, customer_id,
        fit_date AS order_date, fit_amount AS order_amount, fit_method AS payment_method,
        concat_ws(',',
            CASE WHEN sent.order_date IS NOT NULL AND fit_date IS NULL
                THEN 'order_date' END,
            CASE WHEN sent.order_amount IS NOT NULL AND fit_amount IS NULL
                THEN 'order_amount' END,
            CASE WHEN sent.payment_method IS NOT NULL AND fit_method IS NULL
                THEN 'payment_method' END
        ) AS bad_columns
    FROM parsed_orders AS sent
),
judged_orders AS (
    SELECT *, NOT bool_or(is_bad) OVER (PARTITION BY batch_id) AS accepted
    FROM (
        SELECT *, order_id IS NULL OR bad_columns <> ''
            OR order_id IN (SELECT order_id FROM shop_orders)
            OR customer_id IS NOT NULL AND customer_id NOT IN (FROM customers_after)
            OR row_number() OVER (PARTITION BY order_id ORDER BY arrival_id) > 1 AS is_bad
        FROM typed_orders
    )
),
orders_after AS (
    SELECT order_id FROM shop_orders
    UNION ALL
    SELECT order_id FROM judged_orders WHERE accepted
),
parsed_order_items AS (
    SELECT *,
        CASE WHEN length(product_category) <= 30 THEN product_category END AS fit_category,
        try_cast(regexp_extract(quantity, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS fit_quantity,
        try_cast(round(try_cast(regexp_extract(price, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1)
            AS DECIMAL(38, 3)), 2) AS DECIMAL(10, 2)) AS fit_price
    FROM incoming_order_items
),
typed_order_items AS (
    SELECT arrival_id, batch_id, order_item_id, order_id,
        fit_category AS product_category, fit_quantity AS quantity, fit_price AS price,
        concat_ws(',',
            CASE WHEN sent.product_category IS NOT NULL AND fit_category IS NULL
                THEN 'product_category' END,
            CASE WHEN sent.quantity IS NOT NULL AND fit_quantity IS NULL
                THEN 'quantity' END,
            CASE WHEN sent.price IS NOT NULL AND fit_price IS NULL
                THEN 'price' END
        ) AS bad_columns
    FROM parsed_order_items AS sent
),
judged_order_items AS (
    SELECT *, NOT bool_or(is_bad) OVER (PARTITION BY batch_id) AS accepted
    FROM (
        SELECT *, order_item_id IS NULL OR bad_columns <> ''
            OR order_item_id IN (SELECT order_item_id FROM shop_order_items)
            OR order_id IS NOT NULL AND order_id NOT IN (FROM orders_after)
            OR row_number() OVER (PARTITION BY order_item_id ORDER BY arrival_id) > 1 AS is_bad
        FROM typed_order_items
    )
),
judged AS (
    SELECT 'customers' AS table_name, batch_id, is_bad, accepted FROM judged_customers
    UNION ALL
    SELECT 'orders' AS table_name, batch_id, is_bad, accepted FROM judged_orders
    UNION ALL
    SELECT 'order_items' AS table_name, batch_id, is_bad, accepted FROM judged_order_items
)
SELECT table_name, batch_id, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows, accepted,
    count(*) FILTER (accepted) AS stored_rows
FROM judged
GROUP BY table_name, batch_id, accepted
