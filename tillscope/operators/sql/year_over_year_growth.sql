-- Each month's orders and revenue against the same month a year before.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS n,
        sum(order_amount)::DECIMAL(20, 2) AS sales
    FROM shop_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.month, this.n AS order_count, this.sales AS revenue,
    prior.n AS prior_year_orders, prior.sales AS prior_year_revenue,
    ((this.n - prior.n) * 100000
        // nullif(prior.n, 0) * 0.001)::DECIMAL(20, 2) AS order_growth_percent,
    (((this.sales - prior.sales) * 10000000)::HUGEINT
        // nullif(prior.sales * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS revenue_growth_percent
FROM monthly AS this
LEFT JOIN monthly AS prior ON datediff('month', prior.month, this.month) = 12
ORDER BY this.month
