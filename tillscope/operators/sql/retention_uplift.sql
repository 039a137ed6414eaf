-- The revenue gained if retention rose by five percentage points, that is by a twentieth.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
base AS (
    SELECT count(*) AS buyers, count(*) FILTER (n > 1) AS kept,
        sum(spent) FILTER (n > 1) AS kept_sum, count(spent) FILTER (n > 1) AS kept_n,
        sum(spent) FILTER (n = 1) AS once_sum, count(spent) FILTER (n = 1) AS once_n
    FROM buyer
)
SELECT kept AS retained_customers, buyers AS total_customers,
    (kept * 100000 // nullif(buyers, 0) * 0.001)::DECIMAL(20, 2) AS current_retention_percent,
    ((kept_sum * 100)::HUGEINT * buyers // nullif(2 * kept_n, 0) * 0.001)::DECIMAL(20, 2)
        AS projected_revenue_uplift_5_percent_retention
FROM base
