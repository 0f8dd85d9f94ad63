-- Headline pass figures: subscriptions, subscribers, revenue, discounts and share of customers.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
subs AS (
    SELECT sid, cid, sum(coalesce(pass_ticket_discount, 0) + coalesce(pass_dining_voucher, 0)
                         + coalesce(pass_snack_discount, 0) + coalesce(restaurant_instant_discount, 0)) AS disc
    FROM f GROUP BY sid, cid
),
n AS (SELECT count(DISTINCT trim(user_id)) AS customers FROM bronze_bookings WHERE coalesce(trim(user_id), '') <> ''),
s AS (
    SELECT count(*) AS subscriptions, count(DISTINCT sid) AS distinct_pass_ids, count(DISTINCT cid) AS subscribers,
           count(*) * max(plan.plan_price) AS pass_revenue, sum(disc) AS total_discounts
    FROM subs CROSS JOIN plan
)
SELECT subscriptions, distinct_pass_ids, subscribers, CAST(coalesce(pass_revenue, 0) AS DECIMAL(20, 2)) AS pass_revenue,
       CAST(coalesce(total_discounts, 0) AS DECIMAL(20, 2)) AS total_discounts,
       CAST(coalesce(pass_revenue, 0) - coalesce(total_discounts, 0) AS DECIMAL(20, 2)) AS net_revenue_impact,
       customers,
       CASE WHEN customers > 0 THEN ((20000 * subscribers + customers) // (2 * customers)) / 100.0 END
           AS pct_customers_with_pass
FROM s CROSS JOIN n
