-- How many of each month's signups become buyers, and how quickly.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH account AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month, count(order_id) > 0 AS bought,
        min(order_date) - signup_date AS delay
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY customer_id, signup_date
)
SELECT signup_month, count(*) AS signups, count(*) FILTER (bought) AS buyers,
    count(*) FILTER (delay < 0) AS bought_before_signup,
    count(*) FILTER (delay BETWEEN 0 AND 30) AS converted_30d,
    ((count(*) FILTER (bought)) * 100000
        // nullif(count(*), 0) * 0.001)::DECIMAL(20, 2) AS conversion_percent,
    (quantile_disc(delay, 0.5) FILTER (delay >= 0))::INTEGER AS median_delay_days
FROM account
GROUP BY ALL
