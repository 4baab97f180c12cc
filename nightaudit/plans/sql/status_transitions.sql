-- How reservations move between statuses.
-- uses: version_history
WITH spells AS (
    SELECT hotel_id, reservation_id, version_no, valid_from, lower(status) AS from_status
    FROM version_history
    QUALIFY lower(status) IS DISTINCT FROM
            lag(lower(status)) OVER (PARTITION BY hotel_id, reservation_id ORDER BY version_no)
), moves AS (
    SELECT hotel_id, from_status, lead(from_status) OVER succession AS to_status,
           epoch_us(lead(valid_from) OVER succession) - epoch_us(valid_from) AS micros
    FROM spells
    WINDOW succession AS (PARTITION BY hotel_id, reservation_id ORDER BY version_no)
)
SELECT hotel_id, from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY hotel_id, from_status) AS share,
       sum(micros) / 1e6 / (count(*) * 3600) AS mean_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY hotel_id, from_status, to_status
