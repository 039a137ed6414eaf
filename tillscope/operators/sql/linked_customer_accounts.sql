-- Accounts grouped by the person they likely belong to, by comparing all accounts of a city.
WITH RECURSIVE account AS (
    SELECT customer_id AS id, signup_date,
        translate(trim(customer_name, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
        translate(trim(city, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS town
    FROM shop_customers
),
link AS (
    SELECT a.id AS one, b.id AS other
    FROM account AS a
    JOIN account AS b ON a.town = b.town AND abs(a.signup_date - b.signup_date) <= 30
    WHERE a.town <> '' AND length(b.name) >= 6 AND length(a.name) - length(b.name) IN (0, 1)
        AND (a.name[:2] = b.name[:2] OR a.name[-2:] = b.name[-2:])
        AND list_bool_or([
            left(a.name, i) = left(b.name, i)
                AND right(a.name, length(a.name) - i - 1) = right(b.name, length(a.name) - i - 1)
            FOR i IN range(length(a.name))
        ])
),
both_ways AS (
    SELECT one, other FROM link UNION SELECT other, one FROM link
),
reach AS (
    SELECT id, id AS found FROM account
    UNION
    SELECT other, found FROM reach JOIN both_ways ON id = one WHERE found < other
),
member AS (
    SELECT id, min(found) AS person_id,
        (SELECT count(*) FROM shop_orders WHERE customer_id = id) AS orders
    FROM reach
    GROUP BY id
)
SELECT id AS customer_id, person_id, count(*) OVER person AS account_count,
    (sum(orders) OVER person)::BIGINT AS person_orders
FROM member
WINDOW person AS (PARTITION BY person_id)
