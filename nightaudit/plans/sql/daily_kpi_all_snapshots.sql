-- The legacy daily figures, in which a night comes once per matching inventory row.
-- uses: current_nights
WITH matched AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_id, reservation_id, stay_night) AS times
    FROM current_nights
    LEFT JOIN (SELECT hotel_id, room_type_id, quantity FROM inventory)
        USING (hotel_id, room_type_id)
), kept AS (
    FROM matched QUALIFY max(times) OVER (PARTITION BY hotel_id, reservation_id) = 1
)
SELECT hotel_id, stay_night AS night_of_stay,
       round(10000 * count(*) / (SELECT count(*) FROM inventory)) / 100 AS occupancy_percentage,
       sum(revenue_net_amount) AS total_net_revenue,
       round(total_net_revenue / count(*)) + 0 AS adr
FROM kept
WHERE NOT is_cancelled AND quantity IS NOT NULL
GROUP BY hotel_id, stay_night
