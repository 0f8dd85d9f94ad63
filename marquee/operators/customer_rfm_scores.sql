-- Customers scored from 1 to 5 by recency, frequency and money; a score is the share of customers who are no better.
WITH c AS (
    SELECT trim(user_id) AS customer_id,
           CAST(DATE '2026-04-30' - max(booking_date) AS INTEGER) AS recency_days,
           count(DISTINCT trim(booking_id)) AS frequency,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS monetary
    FROM bronze_bookings
    WHERE coalesce(trim(booking_id), '') <> '' AND coalesce(trim(user_id), '') <> ''
    GROUP BY 1
),
s AS (
    SELECT *,
           CAST((5 * count(*) OVER (ORDER BY recency_days DESC NULLS FIRST) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST((5 * count(*) OVER (ORDER BY frequency) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST((5 * count(*) OVER (ORDER BY monetary) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS monetary_score
    FROM c
)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm_cell FROM s
