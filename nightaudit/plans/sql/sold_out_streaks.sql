-- The unbroken periods in which a room type had no room left.
-- uses: room_type_occupancy
SELECT hotel_id, room_type_id, min(night_of_stay) AS first_night, max(night_of_stay) AS last_night,
       count(*)::INTEGER AS nights, max(occupied_rooms - quantity) AS max_overbooked,
       sum(net_revenue) AS net_revenue
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY hotel_id, room_type_id ORDER BY night_of_stay) AS place
    FROM room_type_occupancy
    WHERE rooms_left <= 0
)
GROUP BY hotel_id, room_type_id, night_of_stay - place::INTEGER
