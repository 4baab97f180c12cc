-- What each amendment changed.
-- uses: version_history, segment_nights
WITH valued AS (
    SELECT version_history.*, coalesce(sum(revenue_net_amount), 0) AS value
    FROM version_history
    LEFT JOIN segment_nights USING (hotel_id, reservation_id, reservation_hash)
    GROUP BY ALL
)
SELECT later.hotel_id, later.reservation_id, later.version_no,
       earlier.status AS old_status, later.status AS new_status,
       (later.arrival_date - earlier.arrival_date)::INTEGER AS arrival_shift,
       (later.departure_date - earlier.departure_date)::INTEGER - arrival_shift AS length_change,
       later.value - earlier.value AS value_change
FROM valued AS later
JOIN valued AS earlier
  ON earlier.hotel_id = later.hotel_id AND earlier.reservation_id = later.reservation_id
 AND earlier.version_no = later.version_no - 1
