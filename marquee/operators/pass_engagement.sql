-- Pass mart engagement section on 2026-04-30: capped use against limits and the pass id's bookings.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, trim(booking_id) AS bid,
           trim(booking_category) AS cat, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
cust AS (SELECT DISTINCT trim(user_id) AS customer_id FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> ''),
subs AS (
    SELECT sid, cid, min(booking_date) AS start_date,
           count(*) FILTER (WHERE pass_ticket_discount > 0) AS m, count(*) FILTER (WHERE pass_dining_voucher > 0) AS d
    FROM f GROUP BY sid, cid
),
ids AS (
    SELECT sid, count(DISTINCT bid) AS n, count(DISTINCT bid) FILTER (WHERE cat = 'Movies') AS mb,
           count(DISTINCT bid) FILTER (WHERE cat = 'Dining') AS db,
           count(DISTINCT bid) FILTER (WHERE cat = 'Movies - Snacks') AS sb,
           sum(total_amount) AS spend, count(total_amount) AS amt_n
    FROM f GROUP BY sid
),
j AS (
    SELECT subs.*, ids.n, ids.mb, ids.db, ids.sb, ids.spend, ids.amt_n, plan.movie_benefit_limit AS lm,
           plan.dining_benefit_limit AS ld,
           CAST(least(CAST(start_date + plan.validity_days AS DATE), DATE '2026-04-30') - start_date AS INTEGER) AS days
    FROM subs CROSS JOIN plan JOIN ids ON ids.sid = subs.sid JOIN cust ON cust.customer_id = subs.cid
)
SELECT sid AS subscription_id, cid AS customer_id, CAST(lm AS INTEGER) AS movie_benefit_limit,
       CAST(ld AS INTEGER) AS dining_benefit_limit, CAST(NULL AS INTEGER) AS snack_benefit_limit,
       CASE WHEN lm <> 0 THEN CASE WHEN (((20000 * m + lm) // (2 * lm)) / 100.0) > 100 THEN 100.0 ELSE (((20000 * m + lm) // (2 * lm)) / 100.0) END END AS movie_utilization_pct,
       CASE WHEN ld <> 0 THEN CASE WHEN (((20000 * d + ld) // (2 * ld)) / 100.0) > 100 THEN 100.0 ELSE (((20000 * d + ld) // (2 * ld)) / 100.0) END END AS dining_utilization_pct,
       CASE WHEN lm + ld <> 0 THEN CASE WHEN (((20000 * (m + d) + lm + ld) // (2 * (lm + ld))) / 100.0) > 100 THEN 100.0 ELSE (((20000 * (m + d) + lm + ld) // (2 * (lm + ld))) / 100.0) END END
           AS overall_utilization_pct,
       n AS total_bookings, mb AS movie_bookings, db AS dining_bookings, sb AS snack_bookings,
       CAST(spend AS DECIMAL(20, 2)) AS total_spend_during_pass,
       CAST(spend AS DOUBLE) / amt_n AS avg_booking_value,
       CASE WHEN days <> 0 THEN sign(days) * ((1400 * n + abs(days)) // (2 * abs(days))) / 100.0 END
           AS bookings_per_week
FROM j
