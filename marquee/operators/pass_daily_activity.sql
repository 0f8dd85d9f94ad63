-- New subscriptions and redemptions per calendar day from 2024-10-01 to 2026-04-30.
WITH cal AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2024-10-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
),
f AS (
    SELECT trim(booking_id) AS bid, trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
subs AS (SELECT sid, cid, min(booking_date) AS purchase_date FROM f WHERE coalesce(sid, '') <> '' GROUP BY sid, cid),
red AS (
    SELECT f.sid, booking_date FROM f JOIN subs ON subs.sid = f.sid
    WHERE (pass_ticket_discount > 0 OR pass_dining_voucher > 0 OR restaurant_instant_discount > 0
           OR pass_snack_discount > 0)
),
ns AS (SELECT purchase_date AS d, count(*) AS n, count(DISTINCT cid) AS u FROM subs GROUP BY 1),
nr AS (SELECT booking_date AS d, count(*) AS n, count(DISTINCT sid) AS s FROM red GROUP BY 1),
before AS (SELECT count(*) AS b FROM subs WHERE purchase_date < DATE '2024-10-01')
SELECT c.full_date AS booking_date, coalesce(ns.n, 0) AS new_subscriptions, coalesce(ns.u, 0) AS new_subscribers,
       coalesce(nr.n, 0) AS redemptions, coalesce(nr.s, 0) AS redeeming_subscriptions,
       CAST(sum(coalesce(ns.n, 0)) OVER (ORDER BY c.full_date) + before.b AS BIGINT) AS cumulative_subscriptions
FROM cal c CROSS JOIN before LEFT JOIN ns ON ns.d = c.full_date LEFT JOIN nr ON nr.d = c.full_date
