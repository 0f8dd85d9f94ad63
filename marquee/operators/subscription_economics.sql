-- Discounts given per pass subscription and customer, against the current plan's price.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
g AS (
    SELECT sid, cid,
           sum(coalesce(pass_ticket_discount, 0)) AS m, sum(coalesce(pass_dining_voucher, 0)) AS d,
           sum(coalesce(pass_snack_discount, 0)) AS s, sum(coalesce(restaurant_instant_discount, 0)) AS i
    FROM f GROUP BY sid, cid
),
t AS (
    SELECT g.*, m + d + s + i AS total, plan.plan_price AS price,
           CAST((m + d + s + i) * 100 AS HUGEINT) AS total_c, CAST(plan.plan_price * 100 AS HUGEINT) AS price_c
    FROM g CROSS JOIN plan
)
SELECT sid AS subscription_id, cid AS customer_id,
       CAST(price AS DECIMAL(10, 2)) AS pass_revenue,
       CAST(m AS DECIMAL(20, 2)) AS movie_discounts_given,
       CAST(d AS DECIMAL(20, 2)) AS dining_discounts_given,
       CAST(s AS DECIMAL(20, 2)) AS snack_discounts_given,
       CAST(d + i AS DECIMAL(20, 2)) AS total_dining_discounts,
       CAST(total AS DECIMAL(20, 2)) AS total_discounts_given,
       CAST(price - total AS DECIMAL(20, 2)) AS net_revenue_impact,
       CAST(CASE WHEN price_c <> 0 THEN sign(total_c) * sign(price_c)
                 * ((2 * abs(10000 * total_c) + abs(price_c)) // (2 * abs(price_c)))
                 * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(20, 2)) AS discount_to_revenue_ratio
FROM t
