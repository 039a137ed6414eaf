-- Each month's new, retained, returned and lapsed buyers.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
active AS (
    SELECT customer_id, month, sum(amount) AS spent FROM purchase GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM purchase
),
paired AS (
    SELECT month, this.spent AS now, prior.spent AS earlier,
        month = min(month) OVER (PARTITION BY customer_id) AS is_new
    FROM active AS this
    FULL JOIN (
        SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, spent FROM active
    ) AS prior USING (customer_id, month)
)
SELECT month, count(now) AS active_customers, count(*) FILTER (is_new) AS new_customers,
    count(now + earlier) AS retained_customers,
    count(now) FILTER (earlier IS NULL AND NOT is_new) AS returned_customers,
    count(earlier) FILTER (now IS NULL) AS lapsed_customers,
    (count(now + earlier) * 100000
        // nullif(count(earlier), 0) * 0.001)::DECIMAL(20, 2) AS forward_retention_percent
FROM calendar
LEFT JOIN paired USING (month)
GROUP BY month
