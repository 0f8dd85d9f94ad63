-- For each movie customer the ten titles most similar to their own, by the customers that titles share.
WITH has AS (
    SELECT DISTINCT trim(user_id) AS customer_id, trim(event_name) AS movie_id
    FROM bronze_bookings
    WHERE trim(booking_category) IN ('Movies', 'Movies - Snacks')
      AND coalesce(trim(event_name), '') <> '' AND coalesce(trim(user_id), '') <> ''
),
size AS (SELECT movie_id, count(*) AS n FROM has GROUP BY movie_id),
similarity AS (
    SELECT a.movie_id, b.movie_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
    FROM has a JOIN has b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    JOIN size x ON x.movie_id = a.movie_id JOIN size y ON y.movie_id = b.movie_id
    GROUP BY a.movie_id, b.movie_id
),
scores AS (
    SELECT h.customer_id, s.other AS movie_id, round(sum(s.similarity), 6) AS score
    FROM has h JOIN similarity s USING (movie_id)
    GROUP BY h.customer_id, s.other
),
ranked AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, movie_id) AS rank, movie_id, score
    FROM scores ANTI JOIN has USING (customer_id, movie_id)
    WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
