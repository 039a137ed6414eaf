-- Which categories in a first order bring customers who come back.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
buyer AS (
    SELECT first(order_id ORDER BY order_date, order_id) AS order_id, sum(amount) AS spent,
        count(DISTINCT order_date) > 1 AS back
    FROM purchase
    GROUP BY customer_id
),
held AS (
    SELECT DISTINCT order_id, product_category
    FROM shop_order_items
    WHERE product_category IS NOT NULL
)
SELECT product_category, count(*) AS customer_count, count(*) FILTER (back) AS returned_customers,
    ((count(*) FILTER (back)) * 100000
        // nullif(count(*), 0) * 0.001)::DECIMAL(20, 2) AS return_percent,
    ((sum(spent) * 1000)::HUGEINT
        // nullif(count(spent), 0) * 0.001)::DECIMAL(20, 2) AS avg_lifetime_value
FROM buyer
LEFT JOIN held USING (order_id)
GROUP BY ALL
