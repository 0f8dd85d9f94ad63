-- Pass against non-pass bookings per calendar day from 2024-10-01 to 2026-04-30.
WITH cal AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2024-10-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
),
f AS (
    SELECT trim(booking_id) AS bid, booking_date, trim(booking_category) AS cat, total_amount, quantity, rating,
           cancellation_date IS NOT NULL AS canc, pass_subscription_id IS NOT NULL AS p
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
g AS (
    SELECT booking_date,
           count(DISTINCT bid) FILTER (WHERE p AND cat = 'Movies') AS pm,
           count(DISTINCT bid) FILTER (WHERE p AND cat IN ('Dining', 'Food Festival')) AS pd,
           count(DISTINCT bid) FILTER (WHERE p AND cat = 'Movies - Snacks') AS ps,
           count(DISTINCT bid) FILTER (WHERE NOT p AND cat = 'Movies') AS nm,
           count(DISTINCT bid) FILTER (WHERE NOT p AND cat IN ('Dining', 'Food Festival')) AS nd,
           count(DISTINCT bid) FILTER (WHERE NOT p AND cat = 'Movies - Snacks') AS ns,
           count(DISTINCT bid) FILTER (WHERE p) AS pn, count(DISTINCT bid) FILTER (WHERE NOT p) AS nn,
           count(DISTINCT bid) FILTER (WHERE p AND canc) AS pc, count(DISTINCT bid) FILTER (WHERE NOT p AND canc) AS nc,
           CAST(sum(rating) FILTER (WHERE p) * 10 AS HUGEINT) AS pr, count(rating) FILTER (WHERE p) AS prn,
           CAST(sum(rating) FILTER (WHERE NOT p) * 10 AS HUGEINT) AS nr, count(rating) FILTER (WHERE NOT p) AS nrn,
           CAST(sum(total_amount) FILTER (WHERE p) * 100 AS HUGEINT) AS pv, count(total_amount) FILTER (WHERE p) AS pvn,
           CAST(sum(total_amount) FILTER (WHERE NOT p) * 100 AS HUGEINT) AS nv,
           count(total_amount) FILTER (WHERE NOT p) AS nvn,
           CAST(sum(quantity) FILTER (WHERE p) AS HUGEINT) AS pq, count(quantity) FILTER (WHERE p) AS pqn,
           CAST(sum(quantity) FILTER (WHERE NOT p) AS HUGEINT) AS nq, count(quantity) FILTER (WHERE NOT p) AS nqn
    FROM f GROUP BY booking_date
),
h AS (
    SELECT c.full_date AS booking_date, g.*,
           -- Differences of means in exact units: value difference in cents * pvn * nvn.
           pv * nvn - nv * pvn AS dv_num, pvn * nvn AS dv_den,
           (pq * nqn - nq * pqn) * 100 AS dq_num, pqn * nqn AS dq_den
    FROM cal c LEFT JOIN g ON g.booking_date = c.full_date
)
SELECT booking_date,
       coalesce(pm, 0) AS pass_movie_bookings, coalesce(pd, 0) AS pass_dining_bookings,
       coalesce(ps, 0) AS pass_snack_bookings, coalesce(nm, 0) AS non_pass_movie_bookings,
       coalesce(nd, 0) AS non_pass_dining_bookings, coalesce(ns, 0) AS non_pass_snack_bookings,
       CASE WHEN pn > 0 THEN ((20000 * pc + pn) // (2 * pn)) / 100.0 END AS pass_cancellation_rate_pct,
       CASE WHEN nn > 0 THEN ((20000 * nc + nn) // (2 * nn)) / 100.0 END AS non_pass_cancellation_rate_pct,
       CASE WHEN prn > 0 THEN sign(pr) * ((2 * abs(pr) * 10 + prn) // (2 * prn)) / 100.0 END AS pass_avg_rating,
       CASE WHEN nrn > 0 THEN sign(nr) * ((2 * abs(nr) * 10 + nrn) // (2 * nrn)) / 100.0 END AS non_pass_avg_rating,
       CASE WHEN dv_den > 0 THEN sign(dv_num) * ((2 * abs(dv_num) + dv_den) // (2 * dv_den)) / 100.0 END
           AS pass_avg_value_difference,
       CASE WHEN dq_den > 0 THEN sign(dq_num) * ((2 * abs(dq_num) + dq_den) // (2 * dq_den)) / 100.0 END
           AS pass_tickets_per_booking_difference
FROM h
