-- How many customers never ordered again.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
)
SELECT once AS churned_after_first_purchase,
    if(once > 0, 100, NULL)::DECIMAL(20, 2) AS churn_rate_percent,
    (once * 100000 // nullif(buyers, 0) * 0.001)::DECIMAL(20, 2) AS buyer_churn_rate_percent
FROM (SELECT count(*) FILTER (n = 1) AS once, count(*) AS buyers FROM buyer)
