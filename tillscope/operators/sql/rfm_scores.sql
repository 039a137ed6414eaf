-- Every buyer scored from 1 to 5 on recency, frequency and spend.
WITH purchase AS (
    SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month,
        coalesce(order_amount, 0) AS amount
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'
),
buyer AS (
    SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM purchase
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER
        AS monetary_score
FROM buyer
