-- Venues ranked by revenue, overall and within their city.
WITH v AS (
    WITH v AS (
        SELECT trim(venue_id) AS venue_id, max(trim(venue_name)) AS venue_name, max(trim(venue_type)) AS venue_type,
               max(trim(venue_city)) AS venue_city, CAST(max(venue_capacity) AS BIGINT) AS venue_capacity,
               sum(CAST(rating * 10 AS HUGEINT)) AS rat_s, count(rating) AS rat_n,
               count(DISTINCT CASE WHEN rating IS NOT NULL THEN booking_id END) AS venue_total_reviews
        FROM bronze_bookings WHERE coalesce(trim(venue_id), '') <> '' GROUP BY 1
    ),
    f AS (
        SELECT trim(booking_id) AS bid, trim(user_id) AS cid, trim(venue_id) AS venue_id, booking_date,
               trim(booking_category) AS cat, total_amount, quantity, rating,
               cancellation_date IS NOT NULL AS is_cancelled, coalesce(trim(pass_subscription_id), '') <> '' AS has_pass
        FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(venue_id), '') <> ''
    ),
    s AS (
        SELECT venue_id, count(DISTINCT bid) AS n, count(DISTINCT cid) AS u, count(DISTINCT booking_date) AS days,
               sum(total_amount) AS rev, CAST(sum(total_amount) * 100 AS HUGEINT) AS rev_c, count(total_amount) AS amt_n,
               sum(quantity) AS tickets,
               count(DISTINCT CASE WHEN cat = 'Movies' THEN bid END) AS mb,
               count(DISTINCT CASE WHEN cat IN ('Dining', 'Food Festival') THEN bid END) AS db,
               count(DISTINCT CASE WHEN cat NOT IN ('Movies', 'Dining', 'Food Festival') THEN bid END) AS eb,
               sum(CASE WHEN cat = 'Movies' THEN total_amount END) AS mr,
               sum(CASE WHEN cat IN ('Dining', 'Food Festival') THEN total_amount END) AS dr,
               sum(CASE WHEN cat NOT IN ('Movies', 'Dining', 'Food Festival') THEN total_amount END) AS er,
               min(booking_date) AS first_d, max(booking_date) AS last_d,
               CAST(sum(rating) * 10 AS HUGEINT) AS rs, count(rating) AS rn,
               count(DISTINCT CASE WHEN rating IS NOT NULL THEN bid END) AS rated,
               count(DISTINCT CASE WHEN rating >= 4 THEN bid END) AS high,
               count(DISTINCT CASE WHEN is_cancelled THEN bid END) AS canc,
               count(DISTINCT CASE WHEN has_pass THEN bid END) AS pb,
               sum(CASE WHEN has_pass THEN total_amount END) AS pr
        FROM f GROUP BY venue_id
    )
    SELECT v.venue_id, venue_name, venue_type, venue_city, venue_capacity,
           CAST(CASE WHEN rat_n > 0 THEN sign(rat_s) * ((2 * abs(rat_s) + rat_n) // (2 * rat_n))
                     * CAST(0.1 AS DECIMAL(2, 1)) END AS DECIMAL(3, 1)) AS venue_rating,
           venue_total_reviews,
           coalesce(n, 0) AS total_bookings, coalesce(u, 0) AS unique_customers, coalesce(days, 0) AS days_with_bookings,
           CASE WHEN u > 0 THEN ((200 * n + u) // (2 * u)) / 100.0 END AS bookings_per_customer,
           CAST(rev AS DECIMAL(20, 2)) AS total_revenue,
           CAST(CASE WHEN amt_n > 0 THEN sign(rev_c) * ((2 * abs(rev_c) + amt_n) // (2 * amt_n))
                     * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS avg_booking_value,
           CAST(CASE WHEN n > 0 THEN sign(rev_c) * ((2 * abs(rev_c) + n) // (2 * n))
                     * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS revenue_per_booking,
           CAST(tickets AS BIGINT) AS total_tickets_sold,
           CASE WHEN n > 0 THEN ((200 * tickets + n) // (2 * n)) / 100.0 END AS avg_tickets_per_booking,
           CASE WHEN venue_capacity > 0 AND days > 0 THEN
               CASE WHEN (((20000 * tickets + venue_capacity * days) // (2 * venue_capacity * days)) / 100.0) > 100 THEN 100.0 ELSE (((20000 * tickets + venue_capacity * days) // (2 * venue_capacity * days)) / 100.0) END END
               AS avg_capacity_utilization_pct,
           coalesce(mb, 0) AS movie_bookings, coalesce(db, 0) AS dining_bookings, coalesce(eb, 0) AS event_bookings,
           CAST(mr AS DECIMAL(20, 2)) AS movie_revenue, CAST(dr AS DECIMAL(20, 2)) AS dining_revenue,
           CAST(er AS DECIMAL(20, 2)) AS event_revenue,
           first_d AS first_booking_date, last_d AS last_booking_date,
           CAST(last_d - first_d AS INTEGER) AS days_active,
           CAST(DATE '2026-04-30' - last_d AS INTEGER) AS days_since_last_booking,
           CASE WHEN rn > 0 THEN sign(rs) * ((2 * abs(rs) * 10 + rn) // (2 * rn)) / 100.0 END AS avg_customer_rating,
           coalesce(rated, 0) AS bookings_with_ratings,
           CASE WHEN rated > 0 THEN ((20000 * high + rated) // (2 * rated)) / 100.0 END AS high_rating_pct,
           coalesce(canc, 0) AS cancelled_bookings,
           CASE WHEN n > 0 THEN ((20000 * canc + n) // (2 * n)) / 100.0 END AS cancellation_rate_pct,
           coalesce(pb, 0) AS pass_bookings, CAST(pr AS DECIMAL(20, 2)) AS pass_revenue,
           CASE WHEN n > 0 THEN ((20000 * pb + n) // (2 * n)) / 100.0 END AS pass_penetration_pct,
           CASE WHEN coalesce(n, 0) = 0 THEN 'No Bookings' WHEN DATE '2026-04-30' - last_d <= 30 THEN 'Active'
                WHEN DATE '2026-04-30' - last_d <= 90 THEN 'Low Activity' ELSE 'Inactive' END AS venue_status
    FROM v LEFT JOIN s ON s.venue_id = v.venue_id
)
SELECT venue_id, venue_city, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (PARTITION BY venue_city ORDER BY total_revenue DESC) AS INTEGER) AS city_rank
FROM v WHERE total_revenue IS NOT NULL
