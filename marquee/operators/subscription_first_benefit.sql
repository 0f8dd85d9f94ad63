-- First benefit kind (from the subscription id's earliest row over all customers) and redemption dates.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, trim(booking_id) AS bid, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
first_row AS (
    SELECT sid,
           CASE WHEN pass_ticket_discount > 0 THEN 'Movie' WHEN pass_dining_voucher > 0 THEN 'Dining'
                WHEN pass_snack_discount > 0 THEN 'Snack' END AS first_benefit_type
    FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY booking_date, bid) AS rn FROM f)
    WHERE rn = 1
),
g AS (SELECT sid, cid, min(booking_date) AS first_d, max(booking_date) AS last_d FROM f GROUP BY sid, cid)
SELECT g.sid AS subscription_id, g.cid AS customer_id, first_row.first_benefit_type,
       first_d AS first_redemption_date, last_d AS last_redemption_date,
       0 AS days_to_first_redemption, CAST(last_d - first_d AS INTEGER) AS days_to_last_redemption,
       CAST(last_d - first_d AS INTEGER) AS redemption_span_days
FROM g JOIN first_row ON first_row.sid = g.sid
