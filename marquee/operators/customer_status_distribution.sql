-- Customers, revenue and mean revenue by recency status and loyalty tier.
WITH c AS (
    WITH r AS (
        SELECT *, trim(user_id) AS customer_id,
               row_number() OVER (PARTITION BY trim(user_id)
                                  ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
        FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> ''
    ),
    per AS (
        SELECT trim(user_id) AS customer_id, count(DISTINCT booking_id) AS bookings
        FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> '' GROUP BY 1
    ),
    cust AS (
        SELECT r.customer_id, trim(customer_name) AS customer_name, trim(customer_gender) AS customer_gender,
               TRY_CAST(trim(age) AS DECIMAL(38, 0)) AS age, trim(customer_city) AS customer_city,
               trim(user_state) AS user_state, trim(user_country) AS user_country, user_signup_date,
               user_lifetime_value, per.bookings
        FROM r JOIN per ON per.customer_id = r.customer_id WHERE rn = 1
    ),
    f AS (
        SELECT trim(booking_id) AS bid, trim(user_id) AS customer_id, booking_date, trim(booking_category) AS cat,
               total_amount, discount_applied, cancellation_date IS NOT NULL AS is_cancelled, rating
        FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(user_id), '') <> ''
    ),
    s AS (
        SELECT customer_id, count(DISTINCT bid) AS n,
               count(DISTINCT CASE WHEN cat = 'Movies' THEN bid END) AS mb,
               count(DISTINCT CASE WHEN cat IN ('Dining', 'Food Festival') THEN bid END) AS db,
               count(DISTINCT CASE WHEN cat NOT IN ('Movies', 'Dining', 'Food Festival') THEN bid END) AS eb,
               sum(total_amount) AS rev, count(total_amount) AS amt_n, max(total_amount) AS mx, min(total_amount) AS mn,
               sum(discount_applied) AS disc, count(discount_applied) AS disc_n,
               CAST(sum(CASE WHEN total_amount IS NOT NULL AND discount_applied IS NOT NULL
                             THEN discount_applied END) * 100 AS HUGEINT) AS dboth_c,
               CAST(sum(CASE WHEN total_amount IS NOT NULL AND discount_applied IS NOT NULL
                             THEN total_amount + discount_applied END) * 100 AS HUGEINT) AS gboth_c,
               min(booking_date) AS first_d, max(booking_date) AS last_d, count(DISTINCT booking_date) AS days,
               count(DISTINCT CASE WHEN is_cancelled THEN bid END) AS canc,
               sum(rating) AS rat_s, count(rating) AS rat_n,
               count(DISTINCT CASE WHEN rating IS NOT NULL THEN bid END) AS rated
        FROM f GROUP BY customer_id
    )
    SELECT c.customer_id, customer_name, customer_gender,
           CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
                WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age >= 56 THEN '56+'
                ELSE 'Unknown' END AS age_group,
           customer_city, user_state, user_country,
           CASE WHEN coalesce(user_lifetime_value >= 50000, false) OR bookings >= 20 THEN 'Platinum'
                WHEN coalesce(user_lifetime_value >= 25000, false) OR bookings >= 10 THEN 'Gold'
                WHEN coalesce(user_lifetime_value >= 10000, false) OR bookings >= 5 THEN 'Silver'
                ELSE 'Bronze' END AS loyalty_tier,
           user_signup_date,
           coalesce(n, 0) AS total_bookings, coalesce(mb, 0) AS movie_bookings, coalesce(db, 0) AS dining_bookings,
           coalesce(eb, 0) AS event_bookings,
           CAST(rev AS DECIMAL(20, 2)) AS lifetime_revenue,
           CAST(rev AS DOUBLE) / amt_n AS avg_booking_value,
           mx AS max_booking_value, mn AS min_booking_value,
           CAST(disc AS DECIMAL(20, 2)) AS total_discounts_received,
           CAST(disc AS DOUBLE) / disc_n AS avg_discount_per_booking,
           CASE WHEN gboth_c <> 0 THEN sign(dboth_c) * sign(gboth_c)
                * ((2 * abs(10000 * dboth_c) + abs(gboth_c)) // (2 * abs(gboth_c))) / 100.0 END AS discount_rate_pct,
           first_d AS first_booking_date, last_d AS last_booking_date,
           CAST(last_d - first_d AS INTEGER) AS customer_tenure_days,
           CAST(DATE '2026-04-30' - last_d AS INTEGER) AS days_since_last_booking,
           coalesce(days, 0) AS unique_booking_days,
           CASE WHEN last_d - first_d <> 0 THEN ((200 * n + (last_d - first_d)) // (2 * (last_d - first_d))) / 100.0
                END AS bookings_per_day,
           coalesce(canc, 0) AS cancelled_bookings,
           CASE WHEN n > 0 THEN ((20000 * canc + n) // (2 * n)) / 100.0 END AS cancellation_rate_pct,
           CAST(rat_s AS DOUBLE) / rat_n AS avg_rating_given,
           coalesce(rated, 0) AS bookings_with_reviews,
           CASE WHEN DATE '2026-04-30' - last_d <= 30 THEN 'Active' WHEN DATE '2026-04-30' - last_d <= 90 THEN 'At Risk'
                WHEN DATE '2026-04-30' - last_d <= 180 THEN 'Dormant' ELSE 'Churned' END AS customer_status
    FROM cust c LEFT JOIN s ON s.customer_id = c.customer_id
)
SELECT customer_status, loyalty_tier, count(*) AS customers, CAST(sum(lifetime_revenue) AS DECIMAL(20, 2)) AS revenue,
       CAST(sign(sum(lifetime_revenue)) * ((2 * abs(CAST(sum(lifetime_revenue) * 100 AS HUGEINT)) + count(*))
            // (2 * count(*))) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2)) AS avg_revenue_per_customer
FROM c GROUP BY customer_status, loyalty_tier
