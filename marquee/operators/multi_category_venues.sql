-- The ten busiest venues offering more than one category.
WITH v AS (
    SELECT trim(venue_id) AS venue_id, max(trim(venue_name)) AS venue_name, max(trim(venue_type)) AS venue_type,
           max(trim(venue_city)) AS venue_city, max(trim(venue_state)) AS venue_state,
           count(DISTINCT screen_number) AS total_screens,
           coalesce(array_to_string(list_sort(list_distinct(list(trim(booking_category))
               FILTER (WHERE booking_category IS NOT NULL))), ', '), '') AS venue_categories,
           count(latitude) AS lat_n,
           sum(CAST(rating * 10 AS HUGEINT)) AS rat_s, count(rating) AS rat_n,
           coalesce(bool_or(pass_dining_voucher > 0), false) AS supports_pass_dining,
           coalesce(bool_or(pass_ticket_discount > 0), false) AS supports_pass_movies,
           coalesce(bool_or(pass_snack_discount > 0), false) AS supports_pass_snacks,
           count(DISTINCT booking_id) AS total_bookings
    FROM bronze_bookings WHERE coalesce(trim(venue_id), '') <> '' GROUP BY 1
),
vr AS (
    SELECT *, CASE WHEN rat_n > 0 THEN sign(rat_s) * ((2 * abs(rat_s) + rat_n) // (2 * rat_n)) END AS rating_tenths
    FROM v
)
SELECT CAST(row_number() OVER (ORDER BY total_bookings DESC, venue_id) AS INTEGER) AS rank, venue_id, venue_name,
       venue_categories, total_bookings
FROM vr WHERE venue_categories LIKE '%,%' ORDER BY total_bookings DESC, venue_id LIMIT 10
