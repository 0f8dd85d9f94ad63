-- Pass-related discounts per calendar day from 2024-10-01 to 2026-04-30.
WITH cal AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2024-10-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
),
f AS (
    SELECT booking_date, total_amount, pass_subscription_id IS NOT NULL AS p, pass_ticket_discount,
           pass_dining_voucher, pass_snack_discount, restaurant_instant_discount
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
g AS (
    SELECT booking_date, count(*) AS n,
           sum(coalesce(pass_ticket_discount, 0) + coalesce(pass_snack_discount, 0) + coalesce(pass_dining_voucher, 0)
               + coalesce(restaurant_instant_discount, 0)) AS tot,
           sum(CASE WHEN p THEN pass_ticket_discount ELSE 0 END) AS pm,
           sum(CASE WHEN p THEN pass_dining_voucher ELSE 0 END) AS pd,
           sum(CASE WHEN p THEN pass_snack_discount ELSE 0 END) AS ps,
           sum(CASE WHEN p THEN restaurant_instant_discount ELSE 0 END) AS pi,
           sum(total_amount) FILTER (WHERE p) AS prev
    FROM f GROUP BY booking_date
)
SELECT c.full_date AS booking_date,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE tot END AS DECIMAL(20, 2)) AS total_pass_discounts_given,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE pm END AS DECIMAL(20, 2)) AS pass_movie_discounts,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE pd END AS DECIMAL(20, 2)) AS pass_dining_vouchers,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE ps END AS DECIMAL(20, 2)) AS pass_snack_discounts,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE pi END AS DECIMAL(20, 2)) AS pass_restaurant_instant_discounts,
       CASE WHEN prev <> 0 THEN sign(tot) * sign(prev)
            * ((2 * abs(CAST(tot * 1000000 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
               // (2 * abs(CAST(prev * 100 AS HUGEINT)))) / 100.0 END AS pass_discount_rate_pct
FROM cal c LEFT JOIN g ON g.booking_date = c.full_date
