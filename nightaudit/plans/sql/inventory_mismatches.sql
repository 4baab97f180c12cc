-- The booked room types that the active inventory lacks.
-- uses: reservation_nights
SELECT hotel_id, room_type_id,
       CASE WHEN EXISTS (FROM inventory WHERE NOT is_active AND hotel_id = night.hotel_id
                                          AND room_type_id = night.room_type_id) THEN 'retired'
            WHEN NOT EXISTS (FROM inventory WHERE is_active AND hotel_id = night.hotel_id)
                THEN 'unknown_hotel'
            ELSE 'unknown_room_type'
       END AS cause,
       count(*) AS room_nights,
       count(DISTINCT reservation_id) AS reservations,
       sum(revenue_net_amount) AS net_revenue,
       min(stay_night) AS first_night,
       max(stay_night) AS last_night
FROM reservation_nights AS night
WHERE is_inventory_mismatched AND NOT is_cancelled
GROUP BY hotel_id, room_type_id
