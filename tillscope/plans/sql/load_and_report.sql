-- The monthly figures after the valid incoming customers and orders are loaded.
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
screened_customers AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'null_key'
        WHEN bad_columns <> '' THEN 'bad_value'
        WHEN customer_id IN (SELECT customer_id FROM shop_customers) THEN 'duplicate'
    END AS fault
    FROM typed_customers
),
judged_customers AS (
    SELECT *, coalesce(fault, if(row_number() OVER alike = 1, 'loaded', 'duplicate')) AS status
    FROM screened_customers
    WINDOW alike AS (PARTITION BY customer_id, fault ORDER BY arrival_id)
),
customers_after AS (
    SELECT customer_id FROM shop_customers
    UNION ALL
    SELECT customer_id FROM judged_customers WHERE status = 'loaded'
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
screened_orders AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN bad_columns <> '' THEN 'bad_value'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (FROM customers_after) THEN 'orphan'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'duplicate'
    END AS fault
    FROM typed_orders
),
judged_orders AS (
    SELECT *, coalesce(fault, if(row_number() OVER alike = 1, 'loaded', 'duplicate')) AS status
    FROM screened_orders
    WINDOW alike AS (PARTITION BY order_id, fault ORDER BY arrival_id)
),
all_orders AS (
    SELECT customer_id, order_date, order_amount, false AS is_new FROM shop_orders
    UNION ALL
    SELECT customer_id, order_date, order_amount, true FROM judged_orders WHERE status = 'loaded'
)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
    count(*) FILTER (is_new) AS loaded_orders, sum(order_amount)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (order_date = first_day) AS new_buyers
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day FROM all_orders)
GROUP BY ALL
