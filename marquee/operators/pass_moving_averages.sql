-- Trailing pass averages per calendar day from 2024-10-01 to 2026-04-30.
WITH cal AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2024-10-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
),
f AS (
    SELECT trim(booking_id) AS bid, booking_date, total_amount, pass_subscription_id IS NOT NULL AS p
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
g AS (
    SELECT booking_date, count(DISTINCT bid) AS n, count(DISTINCT bid) FILTER (WHERE p) AS pn,
           sum(total_amount) FILTER (WHERE p) AS prev
    FROM f GROUP BY booking_date
),
d AS (
    SELECT c.full_date AS booking_date, coalesce(n, 0) AS n, coalesce(pn, 0) AS pn,
           CAST(CASE WHEN coalesce(pn, 0) = 0 THEN 0 ELSE prev END * 100 AS HUGEINT) AS prev_c
    FROM cal c LEFT JOIN g ON g.booking_date = c.full_date
),
w AS (
    SELECT booking_date,
           sum(prev_c) OVER w7 AS r7, count(prev_c) OVER w7 AS c7,
           sum(prev_c) OVER w30 AS r30, count(prev_c) OVER w30 AS c30,
           sum(pn) OVER w30 AS b30, count(pn) OVER w30 AS cb30,
           sum(pn) OVER w7 AS p7, sum(n) OVER w7 AS n7
    FROM d
    WINDOW w7 AS (ORDER BY booking_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (ORDER BY booking_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT booking_date,
       CASE WHEN c7 > 0 THEN sign(r7) * ((2 * abs(r7) + c7) // (2 * c7)) / 100.0 END AS pass_revenue_7day_ma,
       CASE WHEN c30 > 0 THEN sign(r30) * ((2 * abs(r30) + c30) // (2 * c30)) / 100.0 END AS pass_revenue_30day_ma,
       CASE WHEN cb30 > 0 THEN ((200 * b30 + cb30) // (2 * cb30)) / 100.0 END AS pass_bookings_30day_ma,
       CASE WHEN n7 > 0 THEN ((20000 * p7 + n7) // (2 * n7)) / 100.0 END AS pass_penetration_7day_ma
FROM w
