-- Pass mart status section on 2026-04-30, for subscriptions of backfilled customers.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, booking_date
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
subs AS (
    SELECT sid, cid, min(booking_date) AS start_date FROM f GROUP BY sid, cid
),
cust AS (
    SELECT customer_id, trim(customer_name) AS customer_name, trim(customer_city) AS customer_city FROM (
        SELECT *, trim(user_id) AS customer_id,
               row_number() OVER (PARTITION BY trim(user_id)
                                  ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
        FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> '') WHERE rn = 1
),
j AS (
    SELECT subs.*, CAST(start_date + plan.validity_days AS DATE) AS end_date, plan.plan_name, plan.plan_price,
           plan.validity_days, cust.customer_name, cust.customer_city
    FROM subs CROSS JOIN plan JOIN cust ON cust.customer_id = subs.cid
)
SELECT sid AS subscription_id, cid AS customer_id, customer_name, customer_city, plan_name AS pass_plan_name,
       plan_price AS pass_plan_price, CAST(validity_days AS INTEGER) AS pass_plan_validity_days,
       start_date AS purchase_date, start_date, end_date,
       CAST(date_trunc('month', start_date) AS DATE) AS cohort_month,
       CAST(date_trunc('quarter', start_date) AS DATE) AS cohort_quarter,
       CAST(year(start_date) AS INTEGER) AS purchase_year, strftime(start_date, '%b') AS purchase_month_name,
       CASE WHEN DATE '2026-04-30' BETWEEN start_date AND end_date THEN 'Active'
            WHEN DATE '2026-04-30' > end_date THEN 'Expired' ELSE 'Future' END AS subscription_status,
       DATE '2026-04-30' BETWEEN start_date AND end_date AS is_active,
       DATE '2026-04-30' > end_date AS is_expired,
       CAST(DATE '2026-04-30' - start_date AS INTEGER) AS days_since_purchase,
       CAST(greatest(end_date - DATE '2026-04-30', 0) AS INTEGER) AS days_until_expiry
FROM j
