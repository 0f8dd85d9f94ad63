-- Mean daily revenue and bookings on holidays and weekends against ordinary days.
WITH d AS (
    WITH cal AS (
        SELECT CAST(d AS DATE) AS full_date
        FROM range(DATE '2024-10-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
    ),
    hol AS (
        SELECT holiday_date, min(holiday_name) AS holiday_name FROM holidays GROUP BY holiday_date
    ),
    fact AS (
        SELECT trim(booking_id) AS booking_id, trim(user_id) AS customer_id, booking_date,
               trim(booking_category) AS cat, total_amount, discount_applied, convenience_fee,
               trim(booking_status) AS booking_status, trim(payment_status) AS payment_status,
               cancellation_date IS NOT NULL AS is_cancelled
        FROM bronze_bookings
        WHERE coalesce(trim(booking_id), '') <> ''
    ),
    lo AS (SELECT min(booking_date) AS first_day FROM fact),
    daily AS (
        SELECT booking_date,
               sum(total_amount) AS rev, count(total_amount) AS n_amt,
               sum(discount_applied) AS disc, sum(convenience_fee) AS fees,
               count(DISTINCT booking_id) AS n, count(DISTINCT customer_id) AS u,
               count(DISTINCT CASE WHEN cat = 'Movies' THEN booking_id END) AS mb,
               count(DISTINCT CASE WHEN cat IN ('Dining', 'Food Festival') THEN booking_id END) AS dbk,
               count(DISTINCT CASE WHEN cat NOT IN ('Movies', 'Dining', 'Food Festival') THEN booking_id END) AS eb,
               sum(CASE WHEN cat = 'Movies' THEN total_amount END) AS mr,
               sum(CASE WHEN cat IN ('Dining', 'Food Festival') THEN total_amount END) AS dr,
               sum(CASE WHEN cat NOT IN ('Movies', 'Dining', 'Food Festival') THEN total_amount END) AS er,
               count(DISTINCT CASE WHEN booking_status = 'CONFIRMED' THEN booking_id END) AS conf,
               count(DISTINCT CASE WHEN is_cancelled THEN booking_id END) AS canc,
               count(DISTINCT CASE WHEN payment_status = 'SUCCESS' THEN booking_id END) AS succ,
               count(DISTINCT CASE WHEN payment_status = 'FAILED' THEN booking_id END) AS fail
        FROM fact
        WHERE booking_date BETWEEN DATE '2024-10-01' AND DATE '2026-12-31'
        GROUP BY booking_date
    ),
    days AS (
        SELECT c.full_date AS booking_date,
               CAST(year(c.full_date) AS INTEGER) AS year,
               CAST(quarter(c.full_date) AS INTEGER) AS quarter,
               CAST(month(c.full_date) AS INTEGER) AS month,
               strftime(c.full_date, '%b') AS month_name,
               CAST(weekofyear(c.full_date) AS INTEGER) AS week_of_year,
               CAST(day(c.full_date) AS INTEGER) AS day_of_month,
               strftime(c.full_date, '%a') AS day_name,
               dayofweek(c.full_date) IN (0, 6) AS is_weekend,
               h.holiday_date IS NOT NULL AS is_holiday,
               d.*
        FROM cal c
        CROSS JOIN lo
        LEFT JOIN hol h ON h.holiday_date = c.full_date
        LEFT JOIN daily d ON d.booking_date = c.full_date
        WHERE c.full_date >= lo.first_day AND c.full_date <= DATE '2026-04-30'
    ),
    filled AS (
        SELECT booking_date, year, quarter, month, month_name, week_of_year, day_of_month, day_name, is_weekend,
               is_holiday,
               CAST(CASE WHEN n IS NULL THEN 0 ELSE rev END AS DECIMAL(20, 2)) AS total_revenue,
               CAST(CASE WHEN n IS NULL THEN 0
                         WHEN n_amt = 0 THEN NULL
                         ELSE sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + n_amt) // (2 * n_amt))
                              * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS avg_booking_value,
               CAST(CASE WHEN n IS NULL THEN 0 ELSE disc END AS DECIMAL(20, 2)) AS total_discounts,
               CAST(CASE WHEN n IS NULL THEN 0 ELSE fees END AS DECIMAL(20, 2)) AS total_convenience_fees,
               coalesce(n, 0) AS total_bookings,
               coalesce(u, 0) AS unique_customers,
               coalesce(mb, 0) AS movie_bookings,
               coalesce(dbk, 0) AS dining_bookings,
               coalesce(eb, 0) AS event_bookings,
               CAST(CASE WHEN n IS NULL THEN 0 ELSE mr END AS DECIMAL(20, 2)) AS movie_revenue,
               CAST(CASE WHEN n IS NULL THEN 0 ELSE dr END AS DECIMAL(20, 2)) AS dining_revenue,
               CAST(CASE WHEN n IS NULL THEN 0 ELSE er END AS DECIMAL(20, 2)) AS event_revenue,
               coalesce(conf, 0) AS confirmed_bookings,
               coalesce(canc, 0) AS cancelled_bookings,
               CASE WHEN n IS NULL THEN 0.0 ELSE ((20000 * canc + n) // (2 * n)) / 100.0 END AS cancellation_rate_pct,
               coalesce(succ, 0) AS successful_payments,
               coalesce(fail, 0) AS failed_payments
        FROM days
    )
    SELECT *,
           CAST(sum(total_revenue) OVER w7 AS DOUBLE) / count(total_revenue) OVER w7 AS revenue_7day_ma,
           CAST(sum(total_revenue) OVER w30 AS DOUBLE) / count(total_revenue) OVER w30 AS revenue_30day_ma
    FROM filled
    WINDOW w7 AS (ORDER BY booking_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (ORDER BY booking_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
    ORDER BY booking_date
)
, g AS (
    SELECT is_holiday, is_weekend, count(*) AS days, CAST(sum(total_revenue) * 100 AS HUGEINT) AS rc,
           sum(total_revenue) AS rev, sum(total_bookings) AS bk
    FROM d GROUP BY is_holiday, is_weekend
),
b AS (SELECT days AS bd, rc AS brc FROM g WHERE NOT is_holiday AND NOT is_weekend)
SELECT is_holiday, is_weekend, days, CAST(rev AS DOUBLE) / days AS avg_daily_revenue,
       CAST(bk AS DOUBLE) / days AS avg_daily_bookings,
       CASE WHEN brc <> 0 THEN
           sign(rc * bd - days * brc) * sign(days * brc)
           * ((2 * abs(10000 * (rc * bd - days * brc)) + abs(days * brc)) // (2 * abs(days * brc))) / 100.0 END
           AS lift_pct
FROM g LEFT JOIN b ON true
