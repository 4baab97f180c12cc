-- The runs of nights in live reservations that no segment covers.
-- uses: latest_reservation, current_nights
WITH expected AS (
    SELECT hotel_id, reservation_id,
           arrival_date + unnest(range(departure_date - arrival_date))::INTEGER AS stay_night
    FROM latest_reservation
    WHERE lower(status) <> 'cancelled'
), uncovered AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, reservation_id ORDER BY stay_night) AS place
    FROM expected
    ANTI JOIN current_nights USING (hotel_id, reservation_id, stay_night)
)
SELECT hotel_id, reservation_id, min(stay_night) AS gap_start, max(stay_night) AS gap_end,
       count(*)::INTEGER AS gap_nights
FROM uncovered
GROUP BY hotel_id, reservation_id, stay_night - place::INTEGER
