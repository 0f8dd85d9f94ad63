-- Every field of a landed data line that would stop the line from loading, with the reason.
WITH spec(field_number, column_name, kind, size) AS (
    VALUES
        (1, 'booking_id', 'text', 100),
        (2, 'user_id', 'text', 50),
        (3, 'customer_name', 'text', 100),
        (4, 'customer_city', 'text', 50),
        (5, 'venue_id', 'text', 50),
        (6, 'booking_date', 'date', NULL),
        (7, 'booking_time', 'time', NULL),
        (8, 'booking_category', 'text', 50),
        (9, 'ticket_type', 'text', 50),
        (10, 'quantity', 'number', 5),
        (11, 'ticket_base_amount', 'number', 8),
        (12, 'snack_amount', 'number', 8),
        (13, 'promo_code', 'text', 50),
        (14, 'promo_discount', 'number', 8),
        (15, 'pass_subscription_id', 'text', 50),
        (16, 'pass_ticket_discount', 'number', 8),
        (17, 'pass_snack_discount', 'number', 8),
        (18, 'pass_dining_voucher', 'number', 8),
        (19, 'restaurant_instant_discount', 'number', 8),
        (20, 'booking_charge_base', 'number', 8),
        (21, 'booking_charge_gst', 'number', 8),
        (22, 'service_charge', 'number', 8),
        (23, 'cover_charge_settlement', 'number', 8),
        (24, 'tax_amount', 'number', 8),
        (25, 'discount_applied', 'number', 8),
        (26, 'convenience_fee', 'number', 8),
        (27, 'total_amount', 'number', 8),
        (28, 'total_savings', 'number', 8),
        (29, 'payment_method', 'text', 50),
        (30, 'payment_status', 'text', 20),
        (31, 'rating', 'number', 2),
        (32, 'loaded_at', 'lineage', NULL),
        (33, 'source_file', 'lineage', 255),
        (34, 'user_email', 'text', 200),
        (35, 'user_phone', 'text', 20),
        (36, 'user_state', 'text', 50),
        (37, 'user_country', 'text', 50),
        (38, 'user_signup_date', 'date', NULL),
        (39, 'user_segment', 'text', 20),
        (40, 'user_lifetime_value', 'number', 8),
        (41, 'preferred_category', 'text', 50),
        (42, 'booking_status', 'text', 50),
        (43, 'cancellation_date', 'date', NULL),
        (44, 'cancellation_reason', 'text', 255),
        (45, 'event_name', 'text', 200),
        (46, 'genre', 'text', 50),
        (47, 'language', 'text', 50),
        (48, 'duration_minutes', 'number', 5),
        (49, 'event_type', 'text', 50),
        (50, 'certification', 'text', 10),
        (51, 'event_date', 'date', NULL),
        (52, 'event_time', 'time', NULL),
        (53, 'venue_name', 'text', 200),
        (54, 'venue_type', 'text', 50),
        (55, 'venue_city', 'text', 50),
        (56, 'venue_state', 'text', 50),
        (57, 'venue_capacity', 'number', 10),
        (58, 'screen_number', 'text', 50),
        (59, 'seating_section', 'text', 50),
        (60, 'latitude', 'number', 4),
        (61, 'longitude', 'number', 4),
        (62, 'base_price', 'number', 8),
        (63, 'dynamic_pricing_flag', 'text', 10),
        (64, 'processing_fee', 'number', 8),
        (65, 'payment_id', 'text', 100),
        (66, 'payment_provider', 'text', 50),
        (67, 'transaction_id', 'text', 100),
        (68, 'review_id', 'text', 100),
        (69, 'review_text', 'text', 1000),
        (70, 'review_date', 'date', NULL),
        (71, 'review_status', 'text', 50),
        (72, 'venue_pricing_tier', 'text', 50),
        (73, 'age', 'text', 50),
        (74, 'customer_gender', 'text', 10)
),
lines AS (
    SELECT source_file, line_number,
           regexp_extract_all(line_text, '(\s*"(?:[^"]|"")*"\s*|[^,]*)(?:,|$)', 1) AS tokens
    FROM landed_lines WHERE line_number > 1
),
cells AS (
    SELECT source_file, line_number, spec.*,
           CASE WHEN spec.field_number <= len(tokens) THEN tokens[spec.field_number] END AS raw
    FROM lines CROSS JOIN spec
),
clean AS (
    SELECT *, CASE WHEN v IN ('NULL', 'null', 'None', '') THEN NULL ELSE v END AS value
    FROM (
        SELECT *, CASE WHEN length(trim(raw)) >= 2 AND starts_with(trim(raw), '"') AND ends_with(trim(raw), '"')
                       THEN trim(replace(substr(trim(raw), 2, length(trim(raw)) - 2), '""', '"'))
                       ELSE trim(raw) END AS v
        FROM cells
    )
),
checked AS (
    SELECT *, CASE
        WHEN column_name IN ('booking_id', 'user_id', 'venue_id', 'booking_date') AND value IS NULL THEN 'MISSING'
        WHEN column_name = 'booking_date'
             AND (NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR try_strptime(value, '%Y-%m-%d') IS NULL) THEN 'BAD_DATE'
        WHEN kind = 'number' AND NOT regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'NOT_NUMBER'
        WHEN kind = 'number' AND length(regexp_extract(value, '^[+-]?0*([0-9]*)', 1)) > size THEN 'OVERFLOW'
        WHEN kind = 'text' AND length(value) > size THEN 'TOO_LONG'
    END AS error
    FROM clean
)
SELECT source_file, line_number, CAST(field_number AS INTEGER) AS field_number, column_name, error,
       value AS raw_value
FROM checked WHERE error IS NOT NULL
