-- Rooms sold against rooms available, per room type and night.
-- uses: counted_nights
SELECT hotel_id, room_type_id, night_of_stay, count(*) AS occupied_rooms, quantity,
       quantity - count(*) AS rooms_left,
       100 * count(*) / nullif(quantity, 0) AS occupancy_percentage,
       sum(revenue_net_amount) AS net_revenue
FROM counted_nights
JOIN (
    SELECT hotel_id, room_type_id, sum(quantity)::BIGINT AS quantity
    FROM inventory
    WHERE is_active
    GROUP BY ALL
) USING (hotel_id, room_type_id)
GROUP BY hotel_id, room_type_id, night_of_stay, quantity
