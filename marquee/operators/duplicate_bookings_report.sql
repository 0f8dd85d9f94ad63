-- Booking ids held by two or more bronze rows: repeats, distinct versions, files and load span.
WITH r AS (SELECT trim(booking_id) AS bid, * FROM bronze_bookings WHERE coalesce(trim(booking_id), '') <> '')
SELECT bid AS booking_id, count(*) AS row_count,
       count(DISTINCT (booking_id, user_id, customer_name, customer_city, venue_id, booking_date, booking_time,
              booking_category, ticket_type, quantity, ticket_base_amount, snack_amount, promo_code, promo_discount,
              pass_subscription_id, pass_ticket_discount, pass_snack_discount, pass_dining_voucher,
              restaurant_instant_discount, booking_charge_base, booking_charge_gst, service_charge,
              cover_charge_settlement, tax_amount, discount_applied, convenience_fee, total_amount, total_savings,
              payment_method, payment_status, rating, loaded_at, source_file, user_email, user_phone, user_state,
              user_country, user_signup_date, user_segment, user_lifetime_value, preferred_category, booking_status,
              cancellation_date, cancellation_reason, event_name, genre, language, duration_minutes, event_type,
              certification, event_date, event_time, venue_name, venue_type, venue_city, venue_state,
              venue_capacity, screen_number, seating_section, latitude, longitude, base_price,
              dynamic_pricing_flag, processing_fee, payment_id, payment_provider, transaction_id, review_id,
              review_text, review_date, review_status, venue_pricing_tier, age, customer_gender)) AS distinct_versions,
       count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT coalesce(booking_status, chr(0))) > 1 AS status_changed
FROM r
GROUP BY bid
HAVING count(*) >= 2
