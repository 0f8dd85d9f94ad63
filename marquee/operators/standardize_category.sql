-- Standard category of each booking row through the alias table (exact match on the trimmed value).
SELECT trim(b.booking_id) AS booking_id, b.booking_category AS raw_booking_category,
       coalesce(a.standard_category, trim(b.booking_category)) AS standard_category
FROM bronze_bookings b
LEFT JOIN category_aliases a ON a.raw_value = trim(b.booking_category)
WHERE coalesce(trim(b.booking_id), '') <> ''
