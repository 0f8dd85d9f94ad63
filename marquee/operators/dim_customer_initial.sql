-- Customer dimension backfill: one current version per trimmed user id.
WITH r AS (
    SELECT *, trim(user_id) AS customer_id,
           row_number() OVER (PARTITION BY trim(user_id)
                              ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
    FROM bronze_bookings
    WHERE coalesce(trim(user_id), '') <> ''
),
per AS (
    SELECT trim(user_id) AS customer_id, count(DISTINCT booking_id) AS bookings,
           bool_or(pass_subscription_id IS NOT NULL) AS has_pass, min(booking_date) AS first_date
    FROM bronze_bookings
    WHERE coalesce(trim(user_id), '') <> ''
    GROUP BY 1
),
pick AS (
    SELECT r.customer_id, trim(customer_name) AS customer_name, trim(user_email) AS customer_email,
           trim(user_phone) AS customer_phone, trim(customer_gender) AS customer_gender,
           TRY_CAST(trim(age) AS DECIMAL(38, 0)) AS age,
           trim(customer_city) AS customer_city, trim(user_state) AS user_state, trim(user_country) AS user_country,
           user_signup_date, trim(user_segment) AS user_segment, user_lifetime_value,
           trim(preferred_category) AS preferred_category, source_file, per.bookings, per.has_pass, per.first_date
    FROM r JOIN per ON per.customer_id = r.customer_id
    WHERE rn = 1
)
SELECT customer_id, customer_name, customer_email, customer_phone, customer_gender, age,
       CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
            WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age >= 56 THEN '56+'
            ELSE 'Unknown' END AS age_group,
       customer_city, user_state, user_country, user_signup_date, user_segment,
       CASE WHEN coalesce(user_lifetime_value >= 50000, false) OR bookings >= 20 THEN 'Platinum'
            WHEN coalesce(user_lifetime_value >= 25000, false) OR bookings >= 10 THEN 'Gold'
            WHEN coalesce(user_lifetime_value >= 10000, false) OR bookings >= 5 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier,
       user_lifetime_value, preferred_category, has_pass AS has_pass_subscription,
       1 AS version_number, first_date AS effective_date, DATE '9999-12-31' AS expiry_date,
       true AS is_current, 'INITIAL_LOAD' AS change_reason, source_file,
       CAST('0x' || substr(md5(customer_id), 1, 15) AS BIGINT) AS customer_key
FROM pick
