-- Occupancy against the snapshot that was in force on each night.
-- uses: reservation_nights
WITH dated AS (
    SELECT hotel_id, room_type_id, stay_night AS night_of_stay, revenue_net_amount,
           (SELECT max(i.ingested_at) FROM inventory AS i WHERE i.ingested_at::DATE <= stay_night)
               AS snapshot_at
    FROM reservation_nights
    WHERE NOT is_cancelled
), snapshots AS (
    SELECT ingested_at AS snapshot_at, hotel_id, room_type_id, quantity FROM inventory
), capacities AS (
    SELECT snapshot_at, hotel_id, sum(quantity)::BIGINT AS capacity FROM snapshots GROUP BY ALL
)
SELECT hotel_id, night_of_stay, snapshot_at, count(*) AS occupied_rooms, capacity,
       100 * count(*) / nullif(capacity, 0) AS occupancy_percentage,
       sum(revenue_net_amount) AS total_net_revenue
FROM dated
SEMI JOIN snapshots USING (snapshot_at, hotel_id, room_type_id)
JOIN capacities USING (snapshot_at, hotel_id)
GROUP BY hotel_id, night_of_stay, snapshot_at, capacity
