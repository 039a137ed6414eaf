-- Each month's revenue change, split into order volume and order value.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS n,
        count(DISTINCT customer_id) AS buyers, sum(order_amount) AS sales
    FROM shop_orders
    WHERE order_date IS NOT NULL AND order_amount IS NOT NULL
    GROUP BY ALL
)
SELECT this.month, this.n AS order_count, this.buyers, this.sales::DECIMAL(20, 2) AS revenue,
    ((this.sales * 1000)::HUGEINT // nullif(this.n, 0) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    (this.sales - prior.sales)::DECIMAL(20, 2) AS revenue_change,
    ((((this.n - prior.n) * prior.sales) * 1000)::HUGEINT
        // nullif(prior.n, 0) * 0.001)::DECIMAL(20, 2) AS volume_effect,
    (revenue_change - volume_effect)::DECIMAL(20, 2) AS value_effect
FROM monthly AS this
LEFT JOIN monthly AS prior ON datediff('month', prior.month, this.month) = 1
