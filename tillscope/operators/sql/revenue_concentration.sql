-- The revenue share of the ten highest-ranked customers, ties included.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
placed AS (
    SELECT *, CASE WHEN rank() OVER (ORDER BY spent DESC NULLS FIRST) < 11 THEN spent END AS top
    FROM buyer
)
SELECT sum(top)::DECIMAL(20, 2) AS top_10_revenue, sum(spent)::DECIMAL(20, 2) AS total_revenue,
    ((sum(top) * 10000000)::HUGEINT
        // nullif(sum(spent) * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS top_10_revenue_percent
FROM placed
