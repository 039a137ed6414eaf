-- What a twentieth more order value, retention or acquisition would add.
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
levers (lever, base_count, worth, units) AS (
    SELECT 'order_value', count(order_amount), sum(order_amount), count(order_amount)
    FROM shop_orders
    UNION ALL
    SELECT 'retention', buyers, kept_sum, kept_n FROM base
    UNION ALL
    SELECT 'acquisition', buyers, once_sum, once_n FROM base
),
gains AS (
    SELECT lever, base_count,
        ((worth * 1000)::HUGEINT // nullif(units, 0) * 0.001)::DECIMAL(20, 2) AS unit_value,
        ((worth * 100)::HUGEINT * base_count
            // nullif(2 * units, 0) * 0.001)::DECIMAL(20, 2) AS revenue_uplift
    FROM levers
)
SELECT *, CASE WHEN revenue_uplift IS NOT NULL THEN (
    SELECT 1 + count(*) FROM gains AS other WHERE other.revenue_uplift > gains.revenue_uplift
)::INTEGER END AS lever_rank
FROM gains
