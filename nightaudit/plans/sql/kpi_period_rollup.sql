-- Room nights, reservations, revenue and ADR at four levels.
-- uses: counted_nights
SELECT ['hotel_month', 'hotel', 'month', 'total'][grouping(hotel_id, stay_month) + 1]
           AS rollup_level,
       hotel_id, stay_month, count(*) AS room_nights,
       count(DISTINCT (hotel_id, reservation_id)) AS reservations,
       sum(revenue_net_amount) AS total_net_revenue,
       round(total_net_revenue / room_nights) + 0 AS adr
FROM counted_nights
GROUP BY CUBE (hotel_id, stay_month)
HAVING room_nights > 0
