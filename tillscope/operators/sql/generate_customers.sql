-- As many stand-in customers as the shop has real ones.
SELECT n AS customer_id, concat('Customer_', n) AS customer_name,
    make_date(2023, 1, 3) + ((n - 1) % 100 * 2)::INTEGER AS signup_date,
    ['Delhi', 'Mumbai', 'Bangalore', 'Pune', 'Hyderabad'][n % 5 + 1] AS city
FROM (SELECT row_number() OVER () AS n FROM shop_customers)
