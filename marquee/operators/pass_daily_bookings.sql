-- All, pass and non-pass bookings per calendar day from 2024-10-01 to 2026-04-30.
WITH cal AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2024-10-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
),
hol AS (SELECT DISTINCT holiday_date FROM holidays),
f AS (
    SELECT trim(booking_id) AS bid, trim(user_id) AS cid, booking_date, total_amount, quantity,
           pass_subscription_id IS NOT NULL AS p
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
g AS (
    SELECT booking_date,
           count(DISTINCT bid) AS n, count(DISTINCT cid) AS u, sum(total_amount) AS rev,
           CAST(sum(total_amount) * 100 AS HUGEINT) AS rev_c, count(total_amount) AS amt_n, sum(quantity) AS q,
           count(DISTINCT bid) FILTER (WHERE p) AS pn, count(DISTINCT cid) FILTER (WHERE p) AS pu,
           sum(total_amount) FILTER (WHERE p) AS prev, CAST(sum(total_amount) FILTER (WHERE p) * 100 AS HUGEINT) AS prev_c,
           count(total_amount) FILTER (WHERE p) AS pamt_n, sum(quantity) FILTER (WHERE p) AS pq,
           count(DISTINCT bid) FILTER (WHERE NOT p) AS nn, count(DISTINCT cid) FILTER (WHERE NOT p) AS nu,
           sum(total_amount) FILTER (WHERE NOT p) AS nrev,
           CAST(sum(total_amount) FILTER (WHERE NOT p) * 100 AS HUGEINT) AS nrev_c,
           count(total_amount) FILTER (WHERE NOT p) AS namt_n, sum(quantity) FILTER (WHERE NOT p) AS nq
    FROM f GROUP BY booking_date
)
SELECT c.full_date AS booking_date,
       CAST(strftime(c.full_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(c.full_date) AS INTEGER) AS year, CAST(quarter(c.full_date) AS INTEGER) AS quarter,
       CAST(month(c.full_date) AS INTEGER) AS month, strftime(c.full_date, '%b') AS month_name,
       CAST(weekofyear(c.full_date) AS INTEGER) AS week_of_year, CAST(day(c.full_date) AS INTEGER) AS day_of_month,
       strftime(c.full_date, '%a') AS day_name, dayofweek(c.full_date) IN (0, 6) AS is_weekend,
       hol.holiday_date IS NOT NULL AS is_holiday,
       coalesce(n, 0) AS total_bookings, coalesce(u, 0) AS total_unique_customers,
       CAST(CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE rev END AS DECIMAL(20, 2)) AS total_revenue,
       CAST(CASE WHEN amt_n > 0 THEN sign(rev_c) * ((2 * abs(rev_c) + amt_n) // (2 * amt_n))
                 * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS avg_booking_value,
       CAST(CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE q END AS BIGINT) AS total_tickets_sold,
       coalesce(pn, 0) AS pass_bookings, coalesce(pu, 0) AS pass_unique_customers,
       CAST(CASE WHEN coalesce(pn, 0) = 0 THEN 0 ELSE prev END AS DECIMAL(20, 2)) AS pass_revenue,
       CAST(CASE WHEN pamt_n > 0 THEN sign(prev_c) * ((2 * abs(prev_c) + pamt_n) // (2 * pamt_n))
                 * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS pass_avg_booking_value,
       CAST(CASE WHEN coalesce(pn, 0) = 0 THEN 0 ELSE pq END AS BIGINT) AS pass_tickets_sold,
       coalesce(nn, 0) AS non_pass_bookings, coalesce(nu, 0) AS non_pass_unique_customers,
       CAST(CASE WHEN coalesce(nn, 0) = 0 THEN 0 ELSE nrev END AS DECIMAL(20, 2)) AS non_pass_revenue,
       CAST(CASE WHEN namt_n > 0 THEN sign(nrev_c) * ((2 * abs(nrev_c) + namt_n) // (2 * namt_n))
                 * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS non_pass_avg_booking_value,
       CAST(CASE WHEN coalesce(nn, 0) = 0 THEN 0 ELSE nq END AS BIGINT) AS non_pass_tickets_sold,
       CASE WHEN n > 0 THEN ((20000 * pn + n) // (2 * n)) / 100.0 END AS pass_penetration_pct,
       CASE WHEN rev_c <> 0 THEN sign(prev_c) * sign(rev_c)
            * ((2 * abs(10000 * prev_c) + abs(rev_c)) // (2 * abs(rev_c))) / 100.0 END AS pass_revenue_contribution_pct
FROM cal c LEFT JOIN hol ON hol.holiday_date = c.full_date LEFT JOIN g ON g.booking_date = c.full_date
