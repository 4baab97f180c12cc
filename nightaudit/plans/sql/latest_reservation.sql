-- Each reservation's current header, and its number of versions.
SELECT *, count(DISTINCT reservation_hash) OVER (PARTITION BY hotel_id, reservation_id) AS versions
FROM reservation_imports
QUALIFY 1 = row_number() OVER (
    PARTITION BY hotel_id, reservation_id
    ORDER BY updated_at DESC, ingested_at DESC, reservation_hash DESC
)
