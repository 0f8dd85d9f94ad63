-- Customer city history: versions are runs of equal city over booking days.
WITH r AS (
    SELECT trim(user_id) AS customer_id, booking_date, trim(customer_city) AS city,
           row_number() OVER (PARTITION BY trim(user_id), booking_date
                              ORDER BY loaded_at DESC, trim(booking_id) DESC, trim(customer_city) DESC) AS rn
    FROM bronze_bookings
    WHERE coalesce(trim(user_id), '') <> '' AND coalesce(trim(customer_city), '') <> ''
),
days AS (SELECT customer_id, booking_date, city FROM r WHERE rn = 1),
marked AS (
    SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY booking_date) AS prev FROM days
),
starts AS (SELECT customer_id, booking_date, city FROM marked WHERE prev IS NULL OR prev <> city),
v AS (
    SELECT customer_id, booking_date, city,
           row_number() OVER (PARTITION BY customer_id ORDER BY booking_date) AS version_number,
           lead(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date) AS next_start
    FROM starts
)
SELECT customer_id, CAST(version_number AS INTEGER) AS version_number, city AS customer_city,
       booking_date AS effective_date, coalesce(next_start, DATE '9999-12-31') AS expiry_date,
       next_start IS NULL AS is_current,
       CASE WHEN version_number = 1 THEN 'INITIAL_LOAD' ELSE 'CITY_CHANGE' END AS change_reason
FROM v
