-- Use number of each redemption within its subscription id and category, placed within the pass validity.
WITH f AS (
    SELECT trim(booking_id) AS bid, trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
subs AS (
    SELECT sid, cid, min(booking_date) AS start_date, CAST(min(booking_date) + plan.validity_days AS DATE) AS end_date
    FROM f CROSS JOIN plan WHERE coalesce(sid, '') <> '' GROUP BY sid, cid, plan.validity_days
),
red AS (
    SELECT *, row_number() OVER (PARTITION BY sid, cat ORDER BY booking_date, bid) AS usage_sequence
    FROM (
        SELECT *,
               CASE WHEN pass_ticket_discount > 0 THEN 'Movie' WHEN pass_dining_voucher > 0 THEN 'Dining Voucher'
                    WHEN restaurant_instant_discount > 0 THEN 'Restaurant Instant'
                    WHEN pass_snack_discount > 0 THEN 'Snack' END AS cat
        FROM f WHERE coalesce(sid, '') <> '' OR restaurant_instant_discount > 0
    )
    WHERE cat IS NOT NULL
)
SELECT red.bid AS booking_id, subs.cid AS subscription_customer_id, cat AS benefit_category,
       booking_date AS redemption_date, CAST(usage_sequence AS INTEGER) AS usage_sequence,
       CAST(booking_date - subs.start_date AS INTEGER) AS days_into_pass,
       coalesce(booking_date BETWEEN subs.start_date AND subs.end_date, false) AS redemption_within_validity
FROM red JOIN subs ON subs.sid = red.sid
