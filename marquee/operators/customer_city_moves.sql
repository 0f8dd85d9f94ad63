-- City changes per month from the customer city history, and customers who moved.
WITH r AS (
    SELECT trim(user_id) AS customer_id, booking_date, trim(customer_city) AS city,
           row_number() OVER (PARTITION BY trim(user_id), booking_date
                              ORDER BY loaded_at DESC, trim(booking_id) DESC, trim(customer_city) DESC) AS rn
    FROM bronze_bookings
    WHERE coalesce(trim(user_id), '') <> '' AND coalesce(trim(customer_city), '') <> ''
),
days AS (SELECT customer_id, booking_date, city FROM r WHERE rn = 1),
marked AS (SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY booking_date) AS prev FROM days)
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, count(*) AS city_changes,
       count(DISTINCT customer_id) AS customers_moved
FROM marked WHERE prev IS NOT NULL AND prev <> city
GROUP BY 1
