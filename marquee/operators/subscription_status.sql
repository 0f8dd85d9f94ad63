-- Validity window and status on 2026-04-30 of each pass subscription and customer.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, booking_date
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
),
plan AS (SELECT * FROM pass_plans WHERE is_current ORDER BY pass_plan_id, version_number LIMIT 1),
g AS (
    SELECT sid, cid, min(booking_date) AS start_date, CAST(min(booking_date) + plan.validity_days AS DATE) AS end_date
    FROM f CROSS JOIN plan GROUP BY sid, cid, plan.validity_days
)
SELECT sid AS subscription_id, cid AS customer_id, start_date AS purchase_date, start_date, end_date,
       CASE WHEN DATE '2026-04-30' < start_date THEN 'Pending'
            WHEN DATE '2026-04-30' <= end_date THEN 'Active' ELSE 'Expired' END AS subscription_status,
       DATE '2026-04-30' BETWEEN start_date AND end_date AS is_active,
       DATE '2026-04-30' > end_date AS is_expired,
       CAST(DATE '2026-04-30' - start_date AS INTEGER) AS days_since_purchase,
       CAST(greatest(end_date - DATE '2026-04-30', 0) AS INTEGER) AS days_until_expiry,
       CAST(date_trunc('month', start_date) AS DATE) AS cohort_month,
       CAST(date_trunc('quarter', start_date) AS DATE) AS cohort_quarter
FROM g
