-- The daily figures against each hotel's own rooms.
-- uses: nightly_totals, room_capacity
SELECT hotel_id, night_of_stay, occupied_rooms, rooms AS capacity,
       round(10000 * occupied_rooms / nullif(rooms, 0)) / 100 AS occupancy_percentage,
       total_net_revenue, adr,
       total_net_revenue / nullif(rooms, 0) AS revpar
FROM nightly_totals
JOIN room_capacity USING (hotel_id)
