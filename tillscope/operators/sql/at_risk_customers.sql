-- High-value customers who have not ordered for more than 60 days.
WITH buyer AS (
    SELECT customer_id, count(*) AS n, sum(order_amount) AS spent, max(order_date) AS last_day
    FROM shop_orders
    GROUP BY ALL
),
at_risk AS (
    SELECT customer_id, spent::DECIMAL(20, 2) AS lifetime_revenue,
        (DATE '2025-12-31' - last_day)::INTEGER AS days_since_last_order
    FROM buyer
    QUALIFY spent * count(spent) OVER () > sum(spent) OVER () AND days_since_last_order > 60
)
SELECT * FROM at_risk ORDER BY 2 DESC, 1 NULLS LAST
