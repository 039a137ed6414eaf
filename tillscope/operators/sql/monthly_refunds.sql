-- Each month's gross revenue and how much of it went back in refunds.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH signed AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
        if(order_amount > 0, order_amount, NULL) AS sale,
        if(order_amount < 0, -order_amount, NULL) AS refund
    FROM shop_orders
)
SELECT month, count(sale) AS sale_count, coalesce(sum(sale), 0)::DECIMAL(20, 2) AS gross_revenue,
    ((sum(sale) * 1000)::HUGEINT
        // nullif(count(sale), 0) * 0.001)::DECIMAL(20, 2) AS avg_sale_value,
    count(refund) AS refund_count, coalesce(sum(refund), 0)::DECIMAL(20, 2) AS refunded,
    ((refunded * 10000000)::HUGEINT
        // nullif(gross_revenue * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS refund_percent
FROM signed
GROUP BY month
ORDER BY month NULLS LAST
