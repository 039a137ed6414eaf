-- Each month's revenue change by new, returned, growing, shrinking and lapsed customers.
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
SELECT month, coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS opening_revenue,
    coalesce(sum(now) FILTER (is_new), 0)::DECIMAL(20, 2) AS new_revenue,
    coalesce(sum(now) FILTER (earlier IS NULL AND NOT is_new), 0)::DECIMAL(20, 2)
        AS returned_revenue,
    coalesce(sum(now - earlier) FILTER (now > earlier), 0)::DECIMAL(20, 2) AS expansion,
    coalesce(sum(earlier - now) FILTER (now < earlier), 0)::DECIMAL(20, 2) AS contraction,
    coalesce(sum(earlier) FILTER (now IS NULL), 0)::DECIMAL(20, 2) AS lapsed_revenue,
    coalesce(sum(now), 0)::DECIMAL(20, 2) AS closing_revenue
FROM calendar
LEFT JOIN paired USING (month)
GROUP BY month
