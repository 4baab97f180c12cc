-- From when to when each version was in force.
SELECT hotel_id, reservation_id, (row_number() OVER succession)::INTEGER AS version_no,
       reservation_hash, status, arrival_date, departure_date,
       updated_at AS valid_from, lead(updated_at) OVER succession AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT DISTINCT ON (hotel_id, reservation_id, reservation_hash) *
    FROM reservation_imports
    ORDER BY updated_at DESC, ingested_at DESC
)
WINDOW succession AS (
    PARTITION BY hotel_id, reservation_id ORDER BY updated_at, ingested_at, reservation_hash
)
