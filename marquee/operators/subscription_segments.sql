-- Subscriber segment per pass subscription and customer from benefit uses against plan limits.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
g AS (
    SELECT sid, cid,
           count(*) FILTER (WHERE pass_ticket_discount > 0) AS m,
           count(*) FILTER (WHERE pass_dining_voucher > 0) AS d,
           count(*) FILTER (WHERE pass_snack_discount > 0) AS s
    FROM f GROUP BY sid, cid
),
t AS (SELECT g.*, plan.movie_benefit_limit AS lm, plan.dining_benefit_limit AS ld FROM g CROSS JOIN plan)
SELECT sid AS subscription_id, cid AS customer_id,
       CASE WHEN m >= lm AND d >= ld THEN 'Power User' WHEN m + d + s IN (1, 2) THEN 'Casual User'
            WHEN m + d + s = 0 THEN 'Underutilizer' ELSE 'Regular User' END AS customer_type,
       coalesce(m >= lm AND d >= ld, false) AS is_power_user,
       m + d + s IN (1, 2) AS is_casual_user,
       m + d + s = 0 AS is_underutilizer,
       (CASE WHEN m > 0 THEN 1 ELSE 0 END) + (CASE WHEN d > 0 THEN 1 ELSE 0 END)
           + (CASE WHEN s > 0 THEN 1 ELSE 0 END) >= 2 AS is_multi_category
FROM t
