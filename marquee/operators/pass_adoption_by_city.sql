-- Subscribers, pass revenue and adoption per customer city and overall.
WITH cust AS (
    SELECT customer_id, trim(customer_city) AS customer_city FROM (
        SELECT *, trim(user_id) AS customer_id,
               row_number() OVER (PARTITION BY trim(user_id)
                                  ORDER BY booking_date DESC, loaded_at DESC, trim(booking_id) DESC, trim(customer_name) DESC,
                                    trim(user_email) DESC, trim(user_phone) DESC, trim(customer_gender) DESC,
                                    trim(age) DESC, trim(customer_city) DESC, trim(user_state) DESC,
                                    trim(user_country) DESC, user_signup_date DESC, trim(user_segment) DESC,
                                    user_lifetime_value DESC, trim(preferred_category) DESC, source_file DESC) AS rn
        FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> '') WHERE rn = 1
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
subs AS (
    SELECT DISTINCT trim(pass_subscription_id) AS sid, trim(user_id) AS cid FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
per AS (SELECT cid, count(*) AS n, count(*) * max(plan.plan_price) AS rev FROM subs CROSS JOIN plan GROUP BY cid),
j AS (SELECT cust.customer_city, per.n, per.rev FROM cust LEFT JOIN per ON per.cid = cust.customer_id),
g AS (
    SELECT customer_city, false AS is_total, count(*) AS customers, count(n) AS subscribers,
           coalesce(sum(n), 0) AS subscriptions, coalesce(sum(rev), 0) AS pass_revenue
    FROM j GROUP BY customer_city
    UNION ALL
    SELECT NULL, true, count(*), count(n), coalesce(sum(n), 0), coalesce(sum(rev), 0) FROM j
)
SELECT customer_city, is_total, customers, subscribers, CAST(subscriptions AS BIGINT) AS subscriptions,
       CAST(pass_revenue AS DECIMAL(20, 2)) AS pass_revenue,
       ((20000 * subscribers + customers) // (2 * customers)) / 100.0 AS adoption_pct
FROM g
