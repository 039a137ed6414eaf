-- The odd spellings of cities, payment methods and categories, each with the usual one.
WITH labels (column_name, spelling) AS (
    SELECT 'city', city FROM shop_customers
    UNION ALL SELECT 'payment_method', payment_method FROM shop_orders
    UNION ALL SELECT 'product_category', product_category FROM shop_order_items
),
counted AS (
    SELECT column_name, spelling, count(*) AS row_count,
        nfc_normalize(lower(trim(spelling, ' '))) AS plain
    FROM labels
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, row_count, first_value(spelling) OVER alike AS usual_spelling
FROM counted
WINDOW alike AS (PARTITION BY column_name, plain ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
