-- Daily revenue, bookings, customers and rows over every bronze row with a booking id.
SELECT booking_date, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT trim(booking_id)) AS bookings,
       count(DISTINCT CASE WHEN coalesce(trim(user_id), '') <> '' THEN trim(user_id) END) AS customers,
       count(*) AS rows
FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
GROUP BY booking_date
