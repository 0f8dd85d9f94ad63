-- Per venue and booking day: bookings, customers, revenue, tickets and capacity use.
WITH cap AS (
    SELECT trim(venue_id) AS venue_id, max(venue_capacity) AS capacity
    FROM bronze_bookings WHERE coalesce(trim(venue_id), '') <> '' GROUP BY 1
),
g AS (
    SELECT trim(venue_id) AS venue_id, booking_date, count(DISTINCT trim(booking_id)) AS total_bookings,
           count(DISTINCT trim(user_id)) AS unique_customers, sum(total_amount) AS revenue, sum(quantity) AS tickets
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(venue_id), '') <> ''
    GROUP BY 1, 2
)
SELECT g.venue_id, booking_date, total_bookings, unique_customers, CAST(revenue AS DECIMAL(20, 2)) AS total_revenue,
       CAST(tickets AS BIGINT) AS tickets_sold,
       CASE WHEN capacity > 0 THEN CASE WHEN (((20000 * tickets + capacity) // (2 * capacity)) / 100.0) > 100 THEN 100.0 ELSE (((20000 * tickets + capacity) // (2 * capacity)) / 100.0) END END
           AS capacity_utilization_pct
FROM g LEFT JOIN cap ON cap.venue_id = g.venue_id
