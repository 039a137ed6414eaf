-- Each account's cities with their periods, and the orders that were placed in each period.
WITH reported AS (
    SELECT customer_id, NULL::DATE AS valid_from, city FROM shop_customers
    UNION ALL
    SELECT customer_id, received_at::DATE AS day, city
    FROM incoming_customers
    WHERE customer_id IS NOT NULL AND (city IS NULL OR length(city) <= 30)
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY arrival_id DESC) = 1
),
moves AS (
    FROM reported
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_turn = 1 OR city IS DISTINCT FROM lag(city) OVER in_turn
),
versions AS (
    SELECT customer_id, (row_number() OVER in_turn)::INTEGER AS version, city, valid_from,
        lead(valid_from) OVER in_turn AS valid_to
    FROM moves
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
current_orders AS (
    SELECT customer_id, order_date, order_amount
    FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT customer_id, order_date, order_amount
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
)
SELECT v.*, count(order_date) AS order_count,
    coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS revenue
FROM versions AS v
LEFT JOIN current_orders AS o ON o.customer_id = v.customer_id
    AND order_date >= coalesce(valid_from, '-infinity')
    AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
