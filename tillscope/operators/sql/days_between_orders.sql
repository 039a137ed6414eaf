-- Each repeat customer's mean number of days between orders.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH gaps AS (
    SELECT customer_id, order_date, datediff('day', order_date, lead(order_date) OVER own) AS gap
    FROM shop_orders
    WINDOW own AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST)
)
SELECT customer_id,
    ((sum(gap) * 1000)::HUGEINT
        // nullif(count(gap), 0) * 0.001)::DECIMAL(20, 2) AS avg_days_between_orders
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2 AND count(order_date) >= 1
ORDER BY 2 NULLS LAST, 1 NULLS LAST
