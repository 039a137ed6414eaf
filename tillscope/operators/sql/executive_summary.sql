-- The headline figures in one row.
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
),
placed AS (
    SELECT *, CASE WHEN rank() OVER (ORDER BY spent DESC NULLS FIRST) < 11 THEN spent END AS top
    FROM buyer
)
SELECT (SELECT sum(order_amount) FROM shop_orders)::DECIMAL(20, 2) AS total_revenue,
    (SELECT count(*) FROM shop_orders) AS total_orders,
    (
        SELECT ((sum(order_amount) * 1000)::HUGEINT
            // nullif(count(order_amount), 0) * 0.001)::DECIMAL(20, 2)
        FROM shop_orders
    ) AS avg_order_value,
    buyers AS total_customers, kept AS retained_customers,
    (kept * 100000 // nullif(buyers, 0) * 0.001)::DECIMAL(20, 2) AS retention_percent,
    ((kept_sum * 1000)::HUGEINT // nullif(kept_n, 0) * 0.001)::DECIMAL(20, 2) AS retained_avg_clv,
    ((once_sum * 1000)::HUGEINT // nullif(once_n, 0) * 0.001)::DECIMAL(20, 2) AS one_time_avg_clv,
    ((kept_sum * 100000)::HUGEINT * once_n
        // nullif((once_sum * 100)::HUGEINT * kept_n, 0) * 0.001)::DECIMAL(20, 2) AS clv_multiple,
    ((kept_sum * 100)::HUGEINT * buyers
        // nullif(2 * kept_n, 0) * 0.001)::DECIMAL(20, 2) AS retention_uplift,
    (
        SELECT ((sum(top) * 10000000)::HUGEINT
            // nullif(sum(spent) * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2)
        FROM placed
    ) AS top_10_revenue_percent
FROM base
