-- Runs of three or more versions less than 30 minutes apart, once the stream has caught up.
WITH pauses AS (
    SELECT *,
           updated_at - lag(updated_at) OVER (
               PARTITION BY hotel_id, reservation_id ORDER BY updated_at
           ) AS pause
    FROM reservation_imports
), runs AS (
    SELECT *,
           count(*) FILTER (pause >= INTERVAL 30 MINUTE) OVER (
               PARTITION BY hotel_id, reservation_id ORDER BY updated_at
           ) AS run
    FROM pauses
)
SELECT hotel_id, reservation_id, min(updated_at) AS first_update, max(updated_at) AS last_update,
       count(DISTINCT reservation_hash) AS versions
FROM runs
GROUP BY hotel_id, reservation_id, run
HAVING versions >= 3
