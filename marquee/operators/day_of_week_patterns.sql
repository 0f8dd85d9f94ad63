-- Bookings and revenue by weekday and category bucket, with bookings per active day.
WITH f AS (
    SELECT trim(booking_id) AS bid, booking_date, total_amount, trim(booking_category) AS cat
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
g AS (
    SELECT CAST(dayofweek(booking_date) AS INTEGER) AS day_of_week,
           CASE WHEN cat = 'Movies' THEN 'movie' WHEN cat IN ('Dining', 'Food Festival') THEN 'dining'
                WHEN cat IS NOT NULL THEN 'event' ELSE 'uncategorised' END AS bucket,
           min(strftime(booking_date, '%a')) AS day_name, count(DISTINCT bid) AS bookings,
           sum(total_amount) AS revenue, count(DISTINCT booking_date) AS active_days
    FROM f GROUP BY 1, 2
)
SELECT day_of_week, bucket, day_name, bookings, CAST(revenue AS DECIMAL(20, 2)) AS revenue, active_days,
       ((200 * bookings + active_days) // (2 * active_days)) / 100.0 AS bookings_per_active_day
FROM g
