-- Bookings and spend of each subscriber under the pass, up to 2026-04-30, and in as many days before it.
WITH b AS (
    SELECT trim(booking_id) AS booking_id, trim(pass_subscription_id) AS sid, trim(user_id) AS cid, booking_date, total_amount
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
subs AS (
    SELECT sid, cid, min(booking_date) AS start_date,
           CAST(least(min(booking_date) + any_value(plan.validity_days), DATE '2026-04-30') AS DATE) AS last_date
    FROM b CROSS JOIN plan WHERE coalesce(sid, '') <> '' GROUP BY sid, cid HAVING min(booking_date) <= DATE '2026-04-30'
),
w AS (SELECT *, CAST(last_date - start_date + 1 AS INTEGER) AS window_days FROM subs),
f AS (
    SELECT w.sid, w.cid, w.start_date, w.window_days, b.booking_id, b.total_amount, b.booking_date >= w.start_date AS during
    FROM w LEFT JOIN b ON b.cid = w.cid AND b.booking_date BETWEEN w.start_date - w.window_days AND w.last_date
),
g AS (
    SELECT sid, cid, start_date, window_days,
           count(DISTINCT booking_id) FILTER (WHERE NOT during) AS bookings_before,
           count(DISTINCT booking_id) FILTER (WHERE during) AS bookings_during,
           CAST(coalesce(sum(total_amount) FILTER (WHERE NOT during), 0) AS DECIMAL(20, 2)) AS spend_before,
           CAST(coalesce(sum(total_amount) FILTER (WHERE during), 0) AS DECIMAL(20, 2)) AS spend_during
    FROM f GROUP BY sid, cid, start_date, window_days
)
SELECT sid AS subscription_id, cid AS customer_id, start_date, window_days, bookings_before, bookings_during, spend_before,
       spend_during, CAST(spend_during - spend_before AS DECIMAL(20, 2)) AS spend_change
FROM g
