-- Pass ids used by two or more customers.
WITH f AS (
    SELECT trim(pass_subscription_id) AS sid, trim(user_id) AS cid, booking_date
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(pass_subscription_id), '') <> ''
)
SELECT sid AS pass_subscription_id, count(DISTINCT cid) AS customers, list_sort(list_distinct(list(cid))) AS customer_ids,
       count(*) AS rows, min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
FROM f GROUP BY sid HAVING count(DISTINCT cid) >= 2
