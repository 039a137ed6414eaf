-- Incoming order items in their declared types, with the values that do not fit named.
WITH parsed_order_items AS (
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
)
SELECT * EXCLUDE (batch_id) FROM typed_order_items
