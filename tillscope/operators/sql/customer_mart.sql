-- One wide row per account with its history, payment method and main category.
WITH history AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM shop_orders
    GROUP BY ALL
),
methods AS (
    SELECT customer_id, payment_method
    FROM shop_orders
    WHERE payment_method IS NOT NULL
    GROUP BY customer_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1
),
categories AS (
    SELECT customer_id, product_category, sum(price::DECIMAL(30, 2) * quantity) AS worth
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    WHERE product_category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY worth DESC, product_category) = 1
)
SELECT customer_id, customer_name, signup_date, city, coalesce(n, 0) AS order_count,
    spent::DECIMAL(20, 2) AS revenue, first_order_date, last_order_date,
    CASE coalesce(n, 0) WHEN 0 THEN 'no_orders' WHEN 1 THEN 'one_time_customer'
        ELSE 'repeat_customer' END AS customer_type,
    payment_method AS usual_payment_method, product_category AS top_category
FROM shop_customers
LEFT JOIN history USING (customer_id)
LEFT JOIN methods USING (customer_id)
LEFT JOIN categories USING (customer_id)
