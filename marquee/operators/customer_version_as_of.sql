-- Each booking with the customer's city version in force on its booking date.
WITH r AS (
    SELECT trim(user_id) AS customer_id, booking_date, trim(customer_city) AS city,
           row_number() OVER (PARTITION BY trim(user_id), booking_date
                              ORDER BY loaded_at DESC, trim(booking_id) DESC, trim(customer_city) DESC) AS rn
    FROM bronze_bookings
    WHERE coalesce(trim(user_id), '') <> '' AND coalesce(trim(customer_city), '') <> ''
),
days AS (SELECT customer_id, booking_date, city FROM r WHERE rn = 1),
marked AS (SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY booking_date) AS prev FROM days),
starts AS (SELECT customer_id, booking_date, city FROM marked WHERE prev IS NULL OR prev <> city),
v AS (
    SELECT customer_id, city, booking_date AS eff,
           row_number() OVER (PARTITION BY customer_id ORDER BY booking_date) AS version_number,
           coalesce(lead(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date), DATE '9999-12-31') AS exp
    FROM starts
),
b AS (
    SELECT trim(booking_id) AS booking_id, trim(user_id) AS customer_id, booking_date
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(user_id), '') <> ''
)
SELECT b.booking_id, b.customer_id, b.booking_date, CAST(v.version_number AS INTEGER) AS version_number,
       v.city AS customer_city
FROM b LEFT JOIN v ON v.customer_id = b.customer_id AND v.eff <= b.booking_date AND b.booking_date < v.exp
