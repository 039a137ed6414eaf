-- Incoming customers in their declared types, with the values that do not fit named.
WITH parsed_customers AS (
    SELECT *,
        CASE WHEN length(customer_name) <= 50 THEN customer_name END AS fit_name,
        CASE WHEN regexp_full_match(signup_date, ' *\d{4}-\d\d-\d\d *')
            AND signup_date NOT LIKE '%0000-%'
            THEN try_cast(trim(signup_date) AS DATE) END AS fit_date,
        CASE WHEN length(city) <= 30 THEN city END AS fit_city
    FROM incoming_customers
),
typed_customers AS (
    SELECT arrival_id, batch_id, customer_id,
        fit_name AS customer_name, fit_date AS signup_date, fit_city AS city,
        concat_ws(',',
            CASE WHEN sent.customer_name IS NOT NULL AND fit_name IS NULL
                THEN 'customer_name' END,
            CASE WHEN sent.signup_date IS NOT NULL AND fit_date IS NULL
                THEN 'signup_date' END,
            CASE WHEN sent.city IS NOT NULL AND fit_city IS NULL
                THEN 'city' END
        ) AS bad_columns
    FROM parsed_customers AS sent
)
SELECT * EXCLUDE (batch_id) FROM typed_customers
