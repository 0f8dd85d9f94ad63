-- Pass mart ROI section: discounts of typed redemptions by benefit-type category against the price.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
cust AS (SELECT DISTINCT trim(user_id) AS customer_id FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> ''),
subs AS (SELECT DISTINCT sid, cid FROM f WHERE coalesce(sid, '') <> ''),
red AS (
    SELECT sid,
           CASE WHEN pass_ticket_discount > 0 THEN 'Movie' WHEN pass_dining_voucher > 0 THEN 'Dining Voucher'
                WHEN restaurant_instant_discount > 0 THEN 'Restaurant Instant'
                WHEN pass_snack_discount > 0 THEN 'Snack' END AS cat,
           pass_ticket_discount, pass_dining_voucher, restaurant_instant_discount, pass_snack_discount
    FROM f WHERE coalesce(sid, '') <> '' OR restaurant_instant_discount > 0
),
typed AS (
    SELECT red.sid, bt.benefit_category AS tc,
           CASE cat WHEN 'Movie' THEN pass_ticket_discount WHEN 'Dining Voucher' THEN pass_dining_voucher
                    WHEN 'Restaurant Instant' THEN restaurant_instant_discount
                    WHEN 'Snack' THEN pass_snack_discount END AS amount
    FROM red
    JOIN subs ON subs.sid = red.sid
    JOIN benefit_types bt ON bt.benefit_type_id = CASE cat
        WHEN 'Movie' THEN 'MOVIE_FREE_TICKET' WHEN 'Dining Voucher' THEN 'DINING_VOUCHER_250'
        WHEN 'Restaurant Instant' THEN 'DINING_INSTANT_DISCOUNT_10PCT' WHEN 'Snack' THEN 'SNACK_DISCOUNT_20PCT' END
    WHERE cat IS NOT NULL
),
per AS (
    SELECT sid, sum(amount) FILTER (WHERE tc = 'Movie') AS m, sum(amount) FILTER (WHERE tc = 'Dining') AS d,
           sum(amount) FILTER (WHERE tc = 'Snack') AS s, sum(amount) AS t
    FROM typed GROUP BY sid
),
j AS (
    SELECT subs.sid, subs.cid, plan.plan_price AS price, coalesce(m, 0) AS m, coalesce(d, 0) AS d,
           coalesce(s, 0) AS s, coalesce(t, 0) AS t
    FROM subs CROSS JOIN plan JOIN cust ON cust.customer_id = subs.cid LEFT JOIN per ON per.sid = subs.sid
)
SELECT sid AS subscription_id, cid AS customer_id, price AS pass_revenue,
       CAST(m AS DECIMAL(20, 2)) AS movie_discounts_given, CAST(d AS DECIMAL(20, 2)) AS dining_discounts_given,
       CAST(s AS DECIMAL(20, 2)) AS snack_discounts_given, CAST(t AS DECIMAL(20, 2)) AS total_discounts_given,
       CAST(price - t AS DECIMAL(20, 2)) AS net_revenue_impact,
       CAST(CASE WHEN price <> 0 THEN sign(t) * sign(price)
                 * ((2 * abs(CAST(t * 1000000 AS HUGEINT)) + abs(CAST(price * 100 AS HUGEINT)))
                    // (2 * abs(CAST(price * 100 AS HUGEINT)))) * CAST(0.01 AS DECIMAL(3, 2)) END
            AS DECIMAL(20, 2)) AS discount_to_revenue_ratio
FROM j
