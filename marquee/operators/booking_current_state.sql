-- Latest received version of each booking: greatest load time, then file, then content.
WITH f AS (
        SELECT trim(booking_id) AS booking_id,
               CASE WHEN trim(booking_category) IN ('Movies', 'Movies - Snacks')
                    THEN coalesce(trim(event_name), trim(venue_id)) END AS movie_id,
               CASE WHEN booking_date BETWEEN DATE '2024-10-01' AND DATE '2026-12-31'
                    THEN CAST(strftime(booking_date, '%Y%m%d') AS INTEGER) END AS booking_date_key,
               trim(booking_category) AS booking_category, booking_category AS raw_booking_category,
               trim(booking_status) AS booking_status, trim(ticket_type) AS ticket_type, booking_date, booking_time, quantity,
               ticket_base_amount, snack_amount,
               CAST(coalesce(ticket_base_amount, 0) + coalesce(snack_amount, 0) AS DECIMAL(11, 2)) AS gross_amount,
               trim(promo_code) AS promo_code, promo_discount, trim(pass_subscription_id) AS pass_subscription_id,
               pass_ticket_discount, pass_snack_discount, pass_dining_voucher, restaurant_instant_discount,
               CAST(coalesce(pass_ticket_discount, 0) + coalesce(pass_snack_discount, 0) + coalesce(pass_dining_voucher, 0)
                    AS DECIMAL(12, 2)) AS total_pass_savings,
               coalesce(trim(pass_subscription_id), '') <> '' AS has_pass_benefit,
               booking_charge_base, booking_charge_gst,
               CAST(coalesce(booking_charge_base, 0) + coalesce(booking_charge_gst, 0) AS DECIMAL(11, 2)) AS booking_fee_total,
               service_charge, cover_charge_settlement, tax_amount, discount_applied, convenience_fee, total_amount,
               total_savings, trim(payment_method) AS payment_method, trim(payment_status) AS payment_status,
               cancellation_date IS NOT NULL AS is_cancelled, rating, source_file, loaded_at,
               trim(user_id) AS customer_id, trim(venue_id) AS venue_id,
               CASE WHEN coalesce(trim(user_id), '') <> '' THEN CAST('0x' || substr(md5(trim(user_id)), 1, 15) AS BIGINT) END
                   AS customer_key,
               CASE WHEN coalesce(trim(venue_id), '') <> '' THEN CAST('0x' || substr(md5(trim(venue_id)), 1, 15) AS BIGINT) END
                   AS venue_key
        FROM bronze_bookings
        WHERE coalesce(trim(booking_id), '') <> ''
)
SELECT booking_id, movie_id, booking_date_key, booking_category, raw_booking_category, booking_status, ticket_type, booking_date, booking_time, quantity, ticket_base_amount, snack_amount, gross_amount, promo_code, promo_discount, pass_subscription_id, pass_ticket_discount, pass_snack_discount, pass_dining_voucher, restaurant_instant_discount, total_pass_savings, has_pass_benefit, booking_charge_base, booking_charge_gst, booking_fee_total, service_charge, cover_charge_settlement, tax_amount, discount_applied, convenience_fee, total_amount, total_savings, payment_method, payment_status, is_cancelled, rating, source_file, customer_id, venue_id, customer_key, venue_key
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY loaded_at DESC, source_file DESC, movie_id DESC, booking_date_key DESC, booking_category DESC, raw_booking_category DESC, booking_status DESC, ticket_type DESC, booking_date DESC, booking_time DESC, quantity DESC, ticket_base_amount DESC, snack_amount DESC, gross_amount DESC, promo_code DESC, promo_discount DESC, pass_subscription_id DESC, pass_ticket_discount DESC, pass_snack_discount DESC, pass_dining_voucher DESC, restaurant_instant_discount DESC, total_pass_savings DESC, has_pass_benefit DESC, booking_charge_base DESC, booking_charge_gst DESC, booking_fee_total DESC, service_charge DESC, cover_charge_settlement DESC, tax_amount DESC, discount_applied DESC, convenience_fee DESC, total_amount DESC, total_savings DESC, payment_method DESC, payment_status DESC, is_cancelled DESC, rating DESC, customer_id DESC, venue_id DESC, customer_key DESC, venue_key DESC) AS rn FROM f)
WHERE rn = 1
