-- Rooms, revenue and rounded average rate per hotel and night.
-- uses: counted_nights
SELECT hotel_id, night_of_stay,
       count(DISTINCT reservation_id) AS occupied_rooms,
       sum(revenue_net_amount) AS total_net_revenue,
       round(total_net_revenue / occupied_rooms) + 0 AS adr
FROM counted_nights
GROUP BY hotel_id, night_of_stay
