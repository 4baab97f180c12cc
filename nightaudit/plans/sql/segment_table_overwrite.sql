-- The segment table without copies.
SELECT DISTINCT ON (hotel_id, reservation_id, reservation_hash, stay_date_hash) *
FROM reservation_stay_dates
ORDER BY ingested_at DESC
