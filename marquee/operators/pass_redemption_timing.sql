-- Pass mart redemption timing: first and last redemption dates and the first benefit type.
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
per AS (
    SELECT sid, min(booking_date) AS first_d, max(booking_date) FILTER (WHERE tc IS NOT NULL) AS last_d FROM rows_ GROUP BY sid
),
first_type AS (
    SELECT sid, tc FROM (
        SELECT rows_.sid, tc, row_number() OVER (PARTITION BY rows_.sid ORDER BY rid) AS rn
        FROM rows_ JOIN per ON per.sid = rows_.sid AND rows_.booking_date = per.first_d
        WHERE tc IS NOT NULL
    ) WHERE rn = 1
)
SELECT subs.sid AS subscription_id, subs.cid AS customer_id, first_d AS first_redemption_date,
       last_d AS last_redemption_date, CAST(first_d - start_date AS INTEGER) AS days_to_first_redemption,
       CAST(last_d - start_date AS INTEGER) AS days_to_last_redemption,
       CAST(last_d - first_d AS INTEGER) AS redemption_span_days, first_type.tc AS first_benefit_type
FROM subs CROSS JOIN plan JOIN cust ON cust.customer_id = subs.cid
LEFT JOIN per ON per.sid = subs.sid LEFT JOIN first_type ON first_type.sid = subs.sid
