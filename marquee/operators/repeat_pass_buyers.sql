-- Passes bought per customer.
WITH subs AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, min(booking_date) AS purchase_date
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
    GROUP BY 1, 2
)
SELECT cid AS customer_id, count(DISTINCT sid) AS pass_purchase_count, count(DISTINCT sid) > 1 AS is_repeat_pass_buyer,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
FROM subs GROUP BY cid
