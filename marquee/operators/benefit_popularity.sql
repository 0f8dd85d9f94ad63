-- Redemptions and discount value per benefit category.
WITH f AS (
    SELECT trim(booking_id) AS bid, trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
subs AS (SELECT DISTINCT sid, cid FROM f WHERE coalesce(sid, '') <> ''),
red AS (
    SELECT sid,
           CASE WHEN pass_ticket_discount > 0 THEN 'Movie' WHEN pass_dining_voucher > 0 THEN 'Dining Voucher'
                WHEN restaurant_instant_discount > 0 THEN 'Restaurant Instant'
                WHEN pass_snack_discount > 0 THEN 'Snack' END AS cat,
           pass_ticket_discount, pass_dining_voucher, restaurant_instant_discount, pass_snack_discount
    FROM f WHERE coalesce(sid, '') <> '' OR restaurant_instant_discount > 0
),
r AS (
    SELECT red.sid, cat,
           CASE cat WHEN 'Movie' THEN pass_ticket_discount WHEN 'Dining Voucher' THEN pass_dining_voucher
                    WHEN 'Restaurant Instant' THEN restaurant_instant_discount
                    WHEN 'Snack' THEN pass_snack_discount END AS amount
    FROM red JOIN subs ON subs.sid = red.sid WHERE cat IS NOT NULL
),
g AS (
    SELECT cat, count(*) AS redemptions, count(DISTINCT sid) AS subscriptions, sum(amount) AS total,
           CAST(sum(amount) * 100 AS HUGEINT) AS total_c, count(amount) AS n
    FROM r GROUP BY cat
)
SELECT cat AS benefit_category, redemptions, subscriptions, CAST(total AS DECIMAL(20, 2)) AS total_discount,
       CAST(CASE WHEN n > 0 THEN sign(total_c) * ((2 * abs(total_c) + n) // (2 * n)) * CAST(0.01 AS DECIMAL(3, 2)) END
            AS DECIMAL(20, 2)) AS avg_discount,
       CAST(rank() OVER (ORDER BY redemptions DESC) AS INTEGER) AS popularity_rank
FROM g
