-- Rooms and revenue on the books at set numbers of days before each night.
-- uses: version_history, segment_nights
WITH sound_versions AS (
    SELECT hotel_id, reservation_id, reservation_hash
    FROM segment_nights
    GROUP BY ALL
    HAVING count(*) = count(DISTINCT stay_night)
), moments AS (
    SELECT *, unnest([0, 7, 14, 30, 60, 90]) AS days_before
    FROM version_history
    JOIN sound_versions USING (hotel_id, reservation_id, reservation_hash)
    JOIN segment_nights USING (hotel_id, reservation_id, reservation_hash)
    WHERE lower(status) <> 'cancelled' AND NOT is_inventory_mismatched
)
SELECT hotel_id, stay_night AS night_of_stay, days_before, count(*) AS rooms,
       sum(revenue_net_amount) AS net_revenue
FROM moments
WHERE valid_from < (stay_night - days_before)::TIMESTAMP
  AND (is_current OR valid_to >= (stay_night - days_before)::TIMESTAMP)
GROUP BY ALL
