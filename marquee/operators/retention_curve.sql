-- Customer-weighted retention by months since first booking.
WITH cohorts AS (
    WITH f AS (
        SELECT trim(booking_id) AS bid, trim(user_id) AS cid, booking_date, total_amount
        FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(user_id), '') <> ''
    ),
    firsts AS (SELECT cid, CAST(date_trunc('month', min(booking_date)) AS DATE) AS cohort_month FROM f GROUP BY cid),
    g AS (
        SELECT cohort_month, CAST(date_trunc('month', booking_date) AS DATE) AS activity_month,
               count(DISTINCT f.cid) AS active_customers, count(DISTINCT bid) AS total_bookings, sum(total_amount) AS rev,
               CAST(sum(total_amount) * 100 AS HUGEINT) AS rev_c
        FROM f JOIN firsts ON firsts.cid = f.cid GROUP BY 1, 2
    ),
    h AS (
        SELECT g.*, CAST((year(activity_month) - year(cohort_month)) * 12 + month(activity_month) - month(cohort_month)
                         AS INTEGER) AS months_since_first
        FROM g
    ),
    k AS (
        SELECT h.*, max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)
               AS cohort_size
        FROM h
    )
    SELECT cohort_month, CAST(year(cohort_month) AS INTEGER) AS cohort_year, strftime(cohort_month, '%b') AS cohort_month_name,
           activity_month, months_since_first, cohort_size, active_customers, total_bookings,
           CAST(rev AS DECIMAL(20, 2)) AS total_revenue,
           CASE WHEN cohort_size > 0 THEN ((20000 * active_customers + cohort_size) // (2 * cohort_size)) / 100.0 END
               AS retention_rate_pct,
           ((200 * total_bookings + active_customers) // (2 * active_customers)) / 100.0 AS bookings_per_customer,
           CAST(sign(rev_c) * ((2 * abs(rev_c) + active_customers) // (2 * active_customers))
                * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2)) AS revenue_per_customer
    FROM k
)
SELECT months_since_first, count(*) AS cohorts, CAST(sum(active_customers) AS BIGINT) AS customers_retained,
       CAST(sum(cohort_size) AS BIGINT) AS customers_in_cohorts,
       CASE WHEN sum(cohort_size) > 0 THEN ((20000 * sum(active_customers) + sum(cohort_size))
            // (2 * sum(cohort_size))) / 100.0 END AS weighted_retention_pct
FROM cohorts GROUP BY months_since_first
