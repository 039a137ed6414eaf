-- All customers ranked by revenue, with their cumulative share.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
placed AS (
    SELECT customer_id, spent, row_number() OVER ranking AS place, count(*) OVER () AS places,
        sum(spent) OVER ranking AS so_far, sum(spent) OVER () AS whole
    FROM buyer
    WHERE customer_id IS NOT NULL AND spent > 0
    WINDOW ranking AS (ORDER BY spent DESC, customer_id)
)
SELECT customer_id, spent::DECIMAL(20, 2) AS revenue, place AS revenue_position,
    so_far::DECIMAL(20, 2) AS cumulative_revenue,
    ((so_far * 10000000)::HUGEINT
        // nullif(whole * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS cumulative_percent,
    (1 + 10 * (place - 1) // places)::INTEGER AS decile
FROM placed
