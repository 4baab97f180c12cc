-- Every night of every current version, overlaps included.
-- uses: latest_reservation, segment_nights
SELECT *, lower(status) = 'cancelled' AS is_cancelled
FROM latest_reservation
JOIN segment_nights USING (hotel_id, reservation_id, reservation_hash)
