-- Retention rates and later revenue in each band of first-month spend.
-- Quotients are cut after the deciding digit by integer division, then rounded by the cast.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        order_amount AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
aged AS (
    SELECT *, min(month) OVER own AS cohort, datediff('month', min(month) OVER own, month) AS age
    FROM purchase
    WINDOW own AS (PARTITION BY customer_id)
),
buyer AS (
    SELECT sum(amount) FILTER (age = 0) AS opening, coalesce(sum(amount), 0) AS whole,
        coalesce(sum(amount) FILTER (age > 0), 0) AS later, count(*) AS n,
        count(DISTINCT order_date) AS days, bool_or(age = 1) AS next_month
    FROM aged
    GROUP BY customer_id
)
SELECT CASE WHEN opening < 1000 THEN 'low' WHEN opening <= 3000 THEN 'mid' ELSE 'high' END
        || '_spend' AS spend_segment,
    count(*) AS customer_count,
    ((count(*) FILTER (n > 1)) * 100000
        // nullif(count(*), 0) * 0.001)::DECIMAL(20, 2) AS repeat_percent,
    ((count(*) FILTER (days > 1)) * 100000
        // nullif(count(*), 0) * 0.001)::DECIMAL(20, 2) AS later_day_percent,
    ((count(*) FILTER (next_month)) * 100000
        // nullif(count(*), 0) * 0.001)::DECIMAL(20, 2) AS next_month_percent,
    ((sum(later) * 1000)::HUGEINT
        // nullif(count(later), 0) * 0.001)::DECIMAL(20, 2) AS avg_later_revenue,
    list(whole ORDER BY whole)[(count(*) + 1) // 2]::DECIMAL(20, 2) AS median_lifetime_value
FROM buyer
GROUP BY 1
