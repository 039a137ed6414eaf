-- The orders whose amount and lines disagree.
WITH cases AS (
    SELECT coalesce(o.order_id, i.order_id) AS order_id, o.order_id IS NULL AS unknown,
        order_amount, count(order_item_id) AS line_count,
        count(price::DECIMAL(30, 2) * quantity) AS complete_lines,
        sum(price::DECIMAL(30, 2) * quantity)::DECIMAL(30, 2) AS line_total
    FROM shop_orders AS o
    FULL JOIN shop_order_items AS i ON o.order_id = i.order_id
    GROUP BY ALL
)
SELECT order_id, order_amount, line_count, line_total,
    (order_amount - line_total)::DECIMAL(30, 2) AS difference,
    CASE
        WHEN unknown THEN 'no_order'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN order_amount IS NULL OR complete_lines < line_count THEN 'incomplete'
        WHEN order_amount <> line_total THEN 'mismatch'
    END AS status
FROM cases
WHERE status IS NOT NULL
