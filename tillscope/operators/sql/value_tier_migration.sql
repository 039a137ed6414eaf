-- How buyers move between the fifths of yearly spend from one year to the next.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'
),
yearly AS (
    SELECT customer_id, year(order_date)::INTEGER AS year, sum(amount) AS spent
    FROM purchase
    GROUP BY ALL
),
tiered AS (
    SELECT *, (1 + 5 * (rank() OVER (y ORDER BY spent) - 1) // count(*) OVER y)::INTEGER AS tier
    FROM yearly
    WINDOW y AS (PARTITION BY year)
),
moves AS (
    SELECT this.year, this.tier, coalesce(later.tier, 0) AS next_tier, count(*) AS customer_count,
        sum(this.spent)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(later.spent), 0)::DECIMAL(20, 2) AS next_revenue
    FROM tiered AS this
    LEFT JOIN tiered AS later ON later.customer_id = this.customer_id AND later.year = this.year + 1
    WHERE this.year <= 2024
    GROUP BY ALL
)
SELECT *,
    (customer_count * 100000
        // nullif(sum(customer_count) OVER origin, 0) * 0.001)::DECIMAL(20, 2) AS tier_percent
FROM moves
WINDOW origin AS (PARTITION BY year, tier)
