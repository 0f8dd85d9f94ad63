-- Customer dimension after inserting customers first seen in rows loaded from 2026-01-01 on.
WITH old AS (SELECT * FROM bronze_bookings WHERE loaded_at < TIMESTAMP '2026-01-01 00:00:00'),
new AS (
    SELECT *, trim(user_id) AS customer_id FROM bronze_bookings
    WHERE loaded_at >= TIMESTAMP '2026-01-01 00:00:00' AND coalesce(trim(user_id), '') <> ''
),
old_pick AS (
    SELECT * FROM (
        SELECT *, trim(user_id) AS customer_id,
               row_number() OVER (PARTITION BY trim(user_id)
                                  ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
        FROM old WHERE coalesce(trim(user_id), '') <> '') WHERE rn = 1
),
old_per AS (
    SELECT trim(user_id) AS customer_id, count(DISTINCT booking_id) AS bookings,
           bool_or(pass_subscription_id IS NOT NULL) AS has_pass, min(booking_date) AS first_date
    FROM old WHERE coalesce(trim(user_id), '') <> '' GROUP BY 1
),
new_pick AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
        FROM new) WHERE rn = 1 AND customer_id NOT IN (SELECT customer_id FROM old_per)
),
new_per AS (SELECT customer_id, count(DISTINCT booking_id) AS bookings FROM new GROUP BY 1),
new_pass AS (
    SELECT p.customer_id, bool_or(n.pass_subscription_id IS NOT NULL) AS has_pass
    FROM new_pick p JOIN new n ON n.customer_id = p.customer_id
        AND n.booking_date = p.booking_date AND n.source_file IS NOT DISTINCT FROM p.source_file
        AND trim(n.customer_name) IS NOT DISTINCT FROM trim(p.customer_name)
        AND trim(n.user_email) IS NOT DISTINCT FROM trim(p.user_email)
        AND trim(n.user_phone) IS NOT DISTINCT FROM trim(p.user_phone)
        AND trim(n.customer_gender) IS NOT DISTINCT FROM trim(p.customer_gender)
        AND trim(n.age) IS NOT DISTINCT FROM trim(p.age)
        AND trim(n.customer_city) IS NOT DISTINCT FROM trim(p.customer_city)
        AND trim(n.user_state) IS NOT DISTINCT FROM trim(p.user_state)
        AND trim(n.user_country) IS NOT DISTINCT FROM trim(p.user_country)
        AND n.user_signup_date IS NOT DISTINCT FROM p.user_signup_date
        AND trim(n.user_segment) IS NOT DISTINCT FROM trim(p.user_segment)
        AND n.user_lifetime_value IS NOT DISTINCT FROM p.user_lifetime_value
        AND trim(n.preferred_category) IS NOT DISTINCT FROM trim(p.preferred_category)
    GROUP BY 1
),
rows_ AS (
    SELECT o.customer_id, o.customer_name, o.user_email, o.user_phone, o.customer_gender, o.age, o.customer_city,
           o.user_state, o.user_country, o.user_signup_date, o.user_segment, o.user_lifetime_value,
           o.preferred_category, o.source_file, per.bookings, per.has_pass, per.first_date AS effective_date,
           'INITIAL_LOAD' AS change_reason
    FROM old_pick o JOIN old_per per ON per.customer_id = o.customer_id
    UNION ALL
    SELECT n.customer_id, n.customer_name, n.user_email, n.user_phone, n.customer_gender, n.age, n.customer_city,
           n.user_state, n.user_country, n.user_signup_date, n.user_segment, n.user_lifetime_value,
           n.preferred_category, n.source_file, np.bookings, ps.has_pass, n.booking_date, 'NEW_CUSTOMER'
    FROM new_pick n JOIN new_per np ON np.customer_id = n.customer_id JOIN new_pass ps ON ps.customer_id = n.customer_id
),
typed AS (SELECT *, TRY_CAST(trim(age) AS DECIMAL(38, 0)) AS age_n FROM rows_)
SELECT customer_id, trim(customer_name) AS customer_name, trim(user_email) AS customer_email,
       trim(user_phone) AS customer_phone, trim(customer_gender) AS customer_gender, age_n AS age,
       CASE WHEN age_n < 18 THEN 'Under 18' WHEN age_n <= 25 THEN '18-25' WHEN age_n <= 35 THEN '26-35'
            WHEN age_n <= 45 THEN '36-45' WHEN age_n <= 55 THEN '46-55' WHEN age_n >= 56 THEN '56+'
            ELSE 'Unknown' END AS age_group,
       trim(customer_city) AS customer_city, trim(user_state) AS user_state, trim(user_country) AS user_country,
       user_signup_date, trim(user_segment) AS user_segment,
       CASE WHEN coalesce(user_lifetime_value >= 50000, false) OR bookings >= 20 THEN 'Platinum'
            WHEN coalesce(user_lifetime_value >= 25000, false) OR bookings >= 10 THEN 'Gold'
            WHEN coalesce(user_lifetime_value >= 10000, false) OR bookings >= 5 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier,
       user_lifetime_value, trim(preferred_category) AS preferred_category, has_pass AS has_pass_subscription,
       1 AS version_number, effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current, change_reason,
       source_file, CAST('0x' || substr(md5(customer_id), 1, 15) AS BIGINT) AS customer_key
FROM typed
