-- The revenue of each product category.
SELECT product_category, sum(price::DECIMAL(30, 2) * quantity)::DECIMAL(30, 2) AS revenue
FROM shop_order_items
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST
