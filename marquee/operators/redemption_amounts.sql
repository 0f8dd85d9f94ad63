-- Value of each benefit redemption, one row per redeemed booking and matching subscription row.
WITH f AS (
    SELECT trim(booking_id) AS booking_id, trim(pass_subscription_id) AS sid, trim(user_id) AS cid, *
        EXCLUDE (booking_id)
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> ''
),
subs AS (
    SELECT DISTINCT sid, cid FROM f WHERE coalesce(sid, '') <> ''
),
red AS (
    SELECT *,
           CASE WHEN pass_ticket_discount > 0 THEN 'Movie' WHEN pass_dining_voucher > 0 THEN 'Dining Voucher'
                WHEN restaurant_instant_discount > 0 THEN 'Restaurant Instant'
                WHEN pass_snack_discount > 0 THEN 'Snack' END AS cat
    FROM f
    WHERE coalesce(sid, '') <> '' OR restaurant_instant_discount > 0
),
typed AS (
    SELECT red.*, subs.cid AS subscription_customer_id, bt.discount_value, bt.min_transaction_value,
           CASE WHEN cat = 'Snack' THEN snack_amount ELSE ticket_base_amount END AS original_amount,
           CASE cat WHEN 'Movie' THEN pass_ticket_discount WHEN 'Dining Voucher' THEN pass_dining_voucher
                    WHEN 'Restaurant Instant' THEN restaurant_instant_discount
                    WHEN 'Snack' THEN pass_snack_discount END AS discount_amount
    FROM red
    JOIN subs ON subs.sid = red.sid
    LEFT JOIN benefit_types bt ON bt.benefit_type_id = CASE cat
        WHEN 'Movie' THEN 'MOVIE_FREE_TICKET' WHEN 'Dining Voucher' THEN 'DINING_VOUCHER_250'
        WHEN 'Restaurant Instant' THEN 'DINING_INSTANT_DISCOUNT_10PCT' WHEN 'Snack' THEN 'SNACK_DISCOUNT_20PCT' END
    WHERE cat IS NOT NULL
)
SELECT booking_id, subscription_customer_id, cat AS benefit_category,
       original_amount, discount_amount,
       CAST(original_amount - discount_amount AS DECIMAL(11, 2)) AS final_amount,
       discount_value AS benefit_value, total_amount AS customer_paid_amount,
       CASE WHEN original_amount <> 0 THEN
           sign(discount_amount) * sign(original_amount)
           * ((2 * abs(CAST(discount_amount * 1000000 AS HUGEINT)) + abs(CAST(original_amount * 100 AS HUGEINT)))
              // (2 * abs(CAST(original_amount * 100 AS HUGEINT)))) / 100.0 END AS discount_pct_of_original,
       CASE WHEN total_amount <> 0 THEN
           sign(discount_amount) * sign(total_amount)
           * ((2 * abs(CAST(discount_amount * 1000000 AS HUGEINT)) + abs(CAST(total_amount * 100 AS HUGEINT)))
              // (2 * abs(CAST(total_amount * 100 AS HUGEINT)))) / 100.0 END AS customer_savings_pct,
       CAST(CASE WHEN cat = 'Dining Voucher'
                      AND ticket_base_amount < coalesce(min_transaction_value, 250)
                 THEN coalesce(min_transaction_value, 250) - ticket_base_amount ELSE 0 END AS DECIMAL(11, 2))
           AS forfeited_amount
FROM typed
