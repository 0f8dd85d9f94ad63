-- Rows loaded per load day, and those more than 3 days late relative to their booking date.
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows_loaded,
       count(*) FILTER (WHERE booking_date < CAST(loaded_at AS DATE) - 3) AS late_rows,
       ((20000 * count(*) FILTER (WHERE booking_date < CAST(loaded_at AS DATE) - 3) + count(*))
           // (2 * count(*))) / 100.0 AS late_pct,
       min(booking_date) AS oldest_booking_date, count(DISTINCT booking_date) AS touched_booking_dates
FROM bronze_bookings
GROUP BY 1
