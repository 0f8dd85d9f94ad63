-- Revenue, bookings, customers and pass revenue share per fiscal quarter (April start).
WITH f AS (
    SELECT trim(booking_id) AS bid, trim(user_id) AS cid, total_amount,
           coalesce(trim(pass_subscription_id), '') <> '' AS has_pass,
           CAST(year(booking_date - INTERVAL 3 MONTH) AS INTEGER) AS fy,
           CAST(quarter(booking_date - INTERVAL 3 MONTH) AS INTEGER) AS fq
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> ''
),
g AS (
    SELECT fy, fq, count(DISTINCT bid) AS bookings, count(DISTINCT CASE WHEN cid <> '' THEN cid END) AS customers,
           sum(total_amount) AS revenue, sum(CASE WHEN has_pass THEN total_amount END) AS pass_revenue
    FROM f GROUP BY fy, fq
)
SELECT fy AS fiscal_year, fq AS fiscal_quarter, 'FQ' || fq || '-FY' || fy AS fiscal_quarter_year,
       bookings, customers, CAST(revenue AS DECIMAL(20, 2)) AS revenue,
       CAST(pass_revenue AS DECIMAL(20, 2)) AS pass_revenue,
       CASE WHEN revenue <> 0 THEN
           sign(pass_revenue) * sign(revenue)
           * ((2 * abs(CAST(pass_revenue * 1000000 AS HUGEINT)) + abs(CAST(revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) / 100.0 END AS pass_share_pct
FROM g
