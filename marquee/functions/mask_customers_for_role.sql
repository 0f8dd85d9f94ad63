-- Customers as the ANALYST role sees them: masked name, mail and phone, no lifetime value.
WITH c AS (
    SELECT customer_id, trim(customer_name) AS name, trim(user_email) AS email, trim(user_phone) AS phone,
           trim(customer_city) AS customer_city
    FROM (SELECT *, trim(user_id) AS customer_id,
                 row_number() OVER (PARTITION BY trim(user_id)
                                    ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC,
                                             trim(customer_name) DESC, trim(user_email) DESC, trim(user_phone) DESC,
                                             trim(customer_gender) DESC, trim(age) DESC, trim(customer_city) DESC,
                                             trim(user_state) DESC, trim(user_country) DESC, user_signup_date DESC,
                                             trim(user_segment) DESC, user_lifetime_value DESC,
                                             trim(preferred_category) DESC, source_file DESC) AS rn
          FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> '')
    WHERE rn = 1
),
w AS (SELECT *, regexp_split_to_array(trim(name), '\s+') AS words FROM c)
SELECT customer_id,
       CASE WHEN name IS NULL THEN NULL
            WHEN len(words) >= 2 THEN words[1] || ' ' || substr(words[len(words)], 1, 1) || '.'
            ELSE name END AS customer_name,
       CASE WHEN email IS NULL THEN NULL
            WHEN position('@' IN email) > 0 THEN
                substr(split_part(email, '@', 1), 1, 2) || '****@'
                || substr(reverse(split_part(reverse(email), '@', 1)), 1, 1) || '****'
                || CASE WHEN position('.' IN reverse(split_part(reverse(email), '@', 1))) > 0
                        THEN '.' || reverse(split_part(reverse(reverse(split_part(reverse(email), '@', 1))), '.', 1))
                        ELSE '' END
            ELSE substr(email, 1, 2) || '****' END AS customer_email,
       CASE WHEN phone IS NULL THEN NULL
            ELSE '******' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END AS customer_phone,
       customer_city, CAST(NULL AS DECIMAL(10, 2)) AS user_lifetime_value
FROM w
