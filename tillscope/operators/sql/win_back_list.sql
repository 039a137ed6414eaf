-- Each city's hundred most valuable at-risk customers and what they bought last.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
at_risk AS (
    SELECT customer_id, spent::DECIMAL(20, 2) AS lifetime_revenue,
        (DATE '2025-12-31' - last_day)::INTEGER AS days_since_last_order
    FROM buyer
    QUALIFY spent * count(spent) OVER () > sum(spent) OVER () AND days_since_last_order > 60
),
listed AS (
    SELECT customer_id, customer_name, city,
        (row_number() OVER (PARTITION BY city ORDER BY lifetime_revenue DESC, customer_id))::INTEGER
            AS city_position,
        lifetime_revenue, days_since_last_order,
        (
            SELECT order_id FROM shop_orders AS o WHERE o.customer_id = at_risk.customer_id
            ORDER BY order_date DESC NULLS LAST, order_id DESC LIMIT 1
        ) AS last_order_id
    FROM at_risk
    JOIN shop_customers USING (customer_id)
)
SELECT *, (
    SELECT product_category
    FROM shop_order_items
    WHERE order_id = last_order_id
        AND product_category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    ORDER BY price::DECIMAL(30, 2) * quantity DESC, order_item_id
    LIMIT 1
) AS last_category
FROM listed
WHERE city_position <= 100
