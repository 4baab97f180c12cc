-- Runs of days without a load in which a hotel's mean rate would have brought ten reservations.
WITH touches AS (
    SELECT DISTINCT hotel_id, reservation_id, ingested_at::DATE AS day FROM reservation_imports
), calendar AS (
    SELECT hotel_id, count(*) / (max(day) - min(day) + 1) AS per_day,
           min(day) + unnest(range((SELECT max(day) FROM touches) - min(day) + 1))::INTEGER AS day
    FROM touches
    GROUP BY hotel_id
), silent AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY day)::INTEGER AS place
    FROM calendar
    ANTI JOIN touches USING (hotel_id, day)
)
SELECT hotel_id, min(day) AS first_day, max(day) AS last_day, count(*) * per_day AS expected,
       max(day) = (SELECT max(day) FROM touches) AS is_ongoing
FROM silent
GROUP BY hotel_id, per_day, day - place
HAVING expected >= 10
