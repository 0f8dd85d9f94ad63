-- Titles, bookings, tickets, revenue and mean title rating per genre.
WITH m AS (
    WITH cust AS (
        SELECT customer_id, trim(customer_gender) AS g, TRY_CAST(trim(age) AS DECIMAL(38, 0)) AS age,
               trim(customer_city) AS city
        FROM (SELECT *, trim(user_id) AS customer_id,
                     row_number() OVER (PARTITION BY trim(user_id)
                                        ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
              FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> '')
        WHERE rn = 1
    ),
    cust2 AS (
        SELECT customer_id, g, city,
               CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
                    WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age >= 56 THEN '56+'
                    ELSE 'Unknown' END AS ag
        FROM cust
    ),
    movies AS (
        SELECT trim(event_name) AS movie_id, max(trim(genre)) AS genre, max(trim(language)) AS language,
               max(duration_minutes) AS duration_minutes, max(trim(certification)) AS cert
        FROM bronze_bookings
        WHERE trim(booking_category) IN ('Movies', 'Movies - Snacks') AND coalesce(trim(event_name), '') <> ''
        GROUP BY 1
    ),
    f AS (
        SELECT trim(booking_id) AS bid, trim(user_id) AS cid,
               coalesce(trim(event_name), trim(venue_id)) AS movie_id, booking_date, total_amount, quantity, rating
        FROM bronze_bookings
        WHERE coalesce(trim(booking_id), '') <> '' AND trim(booking_category) = 'Movies'
    ),
    s AS (
        SELECT f.movie_id, count(DISTINCT bid) AS n, count(DISTINCT cid) AS u, sum(quantity) AS tickets,
               sum(total_amount) AS rev, CAST(sum(total_amount) * 100 AS HUGEINT) AS rev_c, count(total_amount) AS amt_n,
               max(total_amount) AS mx,
               count(DISTINCT bid) FILTER (WHERE c.g = 'Male') AS male,
               count(DISTINCT bid) FILTER (WHERE c.g = 'Female') AS female,
               count(DISTINCT bid) FILTER (WHERE c.ag = '18-25') AS a1,
               count(DISTINCT bid) FILTER (WHERE c.ag = '26-35') AS a2,
               count(DISTINCT bid) FILTER (WHERE c.ag = '36-45') AS a3,
               count(DISTINCT c.city) AS cities,
               CAST(sum(rating) * 10 AS HUGEINT) AS rs, count(rating) AS rn,
               count(DISTINCT bid) FILTER (WHERE rating >= 4) AS high,
               count(DISTINCT bid) FILTER (WHERE rating IS NOT NULL) AS rated,
               min(booking_date) AS first_d, max(booking_date) AS last_d
        FROM f LEFT JOIN cust2 c ON c.customer_id = f.cid
        WHERE f.movie_id IN (SELECT movie_id FROM movies)
        GROUP BY f.movie_id
    )
    SELECT s.movie_id, s.movie_id AS movie_title, language, genre, cert AS movie_certification, duration_minutes,
           n AS total_bookings, u AS unique_customers, CAST(tickets AS BIGINT) AS total_tickets_sold,
           CAST(rev AS DECIMAL(20, 2)) AS total_revenue,
           CAST(CASE WHEN amt_n > 0 THEN sign(rev_c) * ((2 * abs(rev_c) + amt_n) // (2 * amt_n))
                     * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS avg_booking_value,
           mx AS max_booking_value, male AS male_bookings, female AS female_bookings, a1 AS age_18_25_bookings,
           a2 AS age_26_35_bookings, a3 AS age_36_45_bookings, cities AS cities_with_bookings,
           CAST(CASE WHEN rn > 0 THEN sign(rs) * ((2 * abs(rs) + rn) // (2 * rn)) * CAST(0.1 AS DECIMAL(2, 1)) END
                AS DECIMAL(3, 1)) AS avg_customer_rating,
           high AS highly_rated_bookings,
           CASE WHEN rated > 0 THEN ((20000 * high + rated) // (2 * rated)) / 100.0 END AS high_rating_pct,
           first_d AS first_booking_date, last_d AS last_booking_date, CAST(last_d - first_d AS INTEGER) AS days_in_theaters
    FROM s JOIN movies ON movies.movie_id = s.movie_id
)
SELECT genre, count(*) AS titles, CAST(sum(total_bookings) AS BIGINT) AS bookings,
       CAST(sum(total_tickets_sold) AS BIGINT) AS tickets, CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS revenue,
       CASE WHEN count(avg_customer_rating) > 0 THEN
           ((20 * sum(CAST(avg_customer_rating * 10 AS HUGEINT)) + count(avg_customer_rating))
            // (2 * count(avg_customer_rating))) / 100.0 END AS avg_title_rating
FROM m GROUP BY genre
