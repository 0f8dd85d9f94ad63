-- Per venue and booking day: tickets over the trailing seven calendar days against seven days of capacity.
WITH cap AS (
    SELECT trim(venue_id) AS venue_id, max(venue_capacity) AS capacity
    FROM bronze_bookings WHERE coalesce(trim(venue_id), '') <> '' GROUP BY 1
),
g AS (
    SELECT trim(venue_id) AS venue_id, booking_date, sum(quantity) AS tickets
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(venue_id), '') <> ''
    GROUP BY 1, 2
),
w AS (
    SELECT g.venue_id, booking_date, capacity,
           sum(tickets) OVER win AS t7, count(*) OVER win AS d7
    FROM g LEFT JOIN cap ON cap.venue_id = g.venue_id
    WINDOW win AS (PARTITION BY g.venue_id ORDER BY booking_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT venue_id, booking_date, CAST(t7 AS BIGINT) AS tickets_trailing, d7 AS active_days_trailing,
       CASE WHEN capacity > 0 AND t7 IS NOT NULL THEN
           CASE WHEN ((20000 * t7 + 7 * capacity) // (14 * capacity)) / 100.0 > 100 THEN 100.0
                ELSE ((20000 * t7 + 7 * capacity) // (14 * capacity)) / 100.0 END END AS utilization_trailing_pct
FROM w
