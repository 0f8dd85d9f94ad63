-- Bookings, revenue and revenue share per category bucket, 2025-01-01 to 2026-04-30.
WITH f AS (
    SELECT trim(booking_id) AS bid, trim(booking_category) AS cat, total_amount
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND booking_date BETWEEN DATE '2025-01-01' AND DATE '2026-04-30'
),
b AS (
    SELECT CASE WHEN cat = 'Movies' THEN 'movie' WHEN cat IN ('Dining', 'Food Festival') THEN 'dining'
                WHEN cat IS NOT NULL THEN 'event' ELSE 'uncategorised' END AS bucket,
           count(DISTINCT bid) AS bookings, sum(total_amount) AS revenue
    FROM f GROUP BY 1
),
t AS (SELECT b.*, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS all_c, CAST(revenue * 100 AS HUGEINT) AS rev_c FROM b)
SELECT bucket, bookings, CAST(revenue AS DECIMAL(20, 2)) AS revenue,
       CASE WHEN all_c <> 0 THEN sign(rev_c) * sign(all_c)
            * ((2 * abs(10000 * rev_c) + abs(all_c)) // (2 * abs(all_c))) / 100.0 END AS revenue_share_pct
FROM t
