-- The versions that are stored twice or only by half.
-- uses: latest_reservation
WITH counted AS (
    SELECT hotel_id, reservation_id, reservation_hash,
           count(status) AS headers, count(stay_date_hash) AS segments,
           count(DISTINCT stay_date_hash) AS distinct_segments
    FROM (FROM reservation_imports UNION ALL BY NAME FROM reservation_stay_dates)
    GROUP BY ALL
), problems AS (
    SELECT *, 'no_segments' AS problem, headers AS affected_rows FROM counted WHERE segments = 0
    UNION ALL
    SELECT *, 'no_header', segments FROM counted WHERE headers = 0
    UNION ALL
    SELECT *, 'header_copies', headers - 1 FROM counted WHERE headers > 1
    UNION ALL
    SELECT *, 'segment_copies', segments - distinct_segments
    FROM counted WHERE segments > distinct_segments
)
SELECT hotel_id, reservation_id, reservation_hash, problem, affected_rows,
       versions IS NOT NULL AS is_current
FROM problems
LEFT JOIN latest_reservation USING (hotel_id, reservation_id, reservation_hash)
