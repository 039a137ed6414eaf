-- Incoming orders in their declared types, with the values that do not fit named.
WITH parsed_orders AS (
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
)
SELECT * EXCLUDE (batch_id) FROM typed_orders
