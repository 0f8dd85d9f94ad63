-- Pass mart segments from movie and dining uses against plan limits.
WITH f AS (
    SELECT trim(booking_id) AS bid, trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
cust AS (SELECT DISTINCT trim(user_id) AS customer_id FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> ''),
subs AS (
    SELECT sid, cid, min(booking_date) AS start_date,
           count(*) FILTER (WHERE pass_ticket_discount > 0) AS m, count(*) FILTER (WHERE pass_dining_voucher > 0) AS d
    FROM f WHERE coalesce(sid, '') <> '' GROUP BY sid, cid
),
red AS (
    SELECT bid, sid, booking_date,
           CASE WHEN pass_ticket_discount > 0 THEN 'Movie' WHEN pass_dining_voucher > 0 THEN 'Dining Voucher'
                WHEN restaurant_instant_discount > 0 THEN 'Restaurant Instant'
                WHEN pass_snack_discount > 0 THEN 'Snack' END AS cat
    FROM f WHERE coalesce(sid, '') <> '' OR restaurant_instant_discount > 0
),
rows_ AS (
    SELECT red.*, 'RED_' || upper(substr(md5(red.bid || red.cat), 1, 12)) AS rid, bt.benefit_category AS tc
    FROM red
    JOIN subs ON subs.sid = red.sid
    LEFT JOIN benefit_types bt ON bt.benefit_type_id = CASE red.cat
        WHEN 'Movie' THEN 'MOVIE_FREE_TICKET' WHEN 'Dining Voucher' THEN 'DINING_VOUCHER_250'
        WHEN 'Restaurant Instant' THEN 'DINING_INSTANT_DISCOUNT_10PCT' WHEN 'Snack' THEN 'SNACK_DISCOUNT_20PCT' END
    WHERE red.cat IS NOT NULL
),
cats AS (
    SELECT sid, count(DISTINCT tc) FILTER (WHERE tc IN ('Movie', 'Dining', 'Snack')) AS k FROM rows_ GROUP BY sid
),
j AS (
    SELECT subs.*, plan.movie_benefit_limit AS lm, plan.dining_benefit_limit AS ld, coalesce(cats.k, 0) AS k
    FROM subs CROSS JOIN plan JOIN cust ON cust.customer_id = subs.cid LEFT JOIN cats ON cats.sid = subs.sid
)
SELECT sid AS subscription_id, cid AS customer_id,
       CASE WHEN m >= lm AND d >= ld THEN 'Power User' WHEN 2 * (m + d) >= lm + ld THEN 'Casual User'
            ELSE 'Underutilizer' END AS customer_type,
       coalesce(m >= lm AND d >= ld, false) AS is_power_user,
       coalesce(2 * (m + d) >= lm + ld AND 10 * (m + d) <= 8 * (lm + ld), false) AS is_casual_user,
       coalesce(2 * (m + d) < lm + ld, false) AS is_underutilizer,
       k >= 2 AS is_multi_category
FROM j
