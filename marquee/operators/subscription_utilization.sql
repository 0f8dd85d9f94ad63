-- Benefit uses and bookings per pass subscription and customer against the plan's limits.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, trim(booking_id) AS bid,
           trim(booking_category) AS cat, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
g AS (
    SELECT sid, cid,
           count(*) FILTER (WHERE pass_ticket_discount > 0) AS m,
           count(*) FILTER (WHERE pass_dining_voucher > 0) AS d,
           count(*) FILTER (WHERE pass_snack_discount > 0) AS s,
           count(DISTINCT bid) AS n,
           count(*) FILTER (WHERE cat IN ('Movies', 'Movies - Snacks')) AS mb,
           count(*) FILTER (WHERE cat = 'Dining') AS db,
           count(*) FILTER (WHERE cat = 'Movies - Snacks' AND snack_amount > 0) AS sb,
           sum(coalesce(total_amount, 0)) AS spend,
           CAST(sum(coalesce(total_amount, 0)) * 100 AS HUGEINT) AS spend_c,
           count(*) AS rows_n
    FROM f GROUP BY sid, cid
),
t AS (
    SELECT g.*, plan.movie_benefit_limit AS lm, plan.dining_benefit_limit AS ld, plan.validity_days AS v,
           CASE WHEN plan.snack_is_unlimited THEN NULL ELSE 999 END AS ls
    FROM g CROSS JOIN plan
)
SELECT sid AS subscription_id, cid AS customer_id,
       m AS movie_benefits_used, d AS dining_benefits_used, s AS snack_benefits_used,
       m + d + s AS total_benefits_redeemed,
       CAST(lm AS INTEGER) AS movie_benefit_limit, CAST(ld AS INTEGER) AS dining_benefit_limit,
       CAST(ls AS INTEGER) AS snack_benefit_limit,
       CASE WHEN lm <> 0 THEN ((20000 * m + lm) // (2 * lm)) / 100.0 END AS movie_utilization_pct,
       CASE WHEN ld <> 0 THEN ((20000 * d + ld) // (2 * ld)) / 100.0 END AS dining_utilization_pct,
       CASE WHEN lm + ld <> 0 THEN ((20000 * (m + d) + lm + ld) // (2 * (lm + ld))) / 100.0 END
           AS overall_utilization_pct,
       n AS total_bookings, mb AS movie_bookings, db AS dining_bookings, sb AS snack_bookings,
       CAST(spend AS DECIMAL(20, 2)) AS total_spend_during_pass,
       CAST(sign(spend_c) * ((2 * abs(spend_c) + rows_n) // (2 * rows_n)) * CAST(0.01 AS DECIMAL(3, 2))
            AS DECIMAL(20, 2)) AS avg_booking_value,
       CASE WHEN v <> 0 THEN ((1400 * n + v) // (2 * v)) / 100.0 END AS bookings_per_week
FROM t
