-- The change in revenue from one month with orders to the next.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY month NULLS LAST) AS place
    FROM (
        SELECT date_trunc('month', order_date)::DATE AS month,
            sum(order_amount)::DECIMAL(20, 2) AS sales
        FROM shop_orders
        GROUP BY ALL
    )
)
SELECT this.month, this.sales AS revenue, prior.sales AS previous_month_revenue,
    (((this.sales - prior.sales) * 10000000)::HUGEINT
        // nullif(prior.sales * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS mom_growth_percent
FROM numbered AS this
LEFT JOIN numbered AS prior ON prior.place = this.place - 1
ORDER BY this.place
