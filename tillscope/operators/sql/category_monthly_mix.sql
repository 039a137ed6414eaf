-- Each category's revenue, share and rank, month by month.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH cells AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_category,
        count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
        sum(quantity)::BIGINT AS units,
        sum(price::DECIMAL(30, 2) * quantity)::DECIMAL(30, 2) AS revenue
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    WHERE quantity IS NOT NULL AND price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    ((revenue * 10000000)::HUGEINT
        // nullif((sum(revenue) OVER m) * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2)
        AS revenue_percent,
    (rank() OVER (m ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM cells
WINDOW m AS (PARTITION BY month)
