-- The reservations in which a night occurs twice.
-- uses: current_nights
SELECT hotel_id, reservation_id,
       count(*) AS nights,
       count(*) FILTER (times > 1) AS repeated_nights,
       min(stay_night) FILTER (times > 1) AS first_repeated_night,
       sum(revenue) AS net_revenue
FROM (
    SELECT hotel_id, reservation_id, stay_night, count(*) AS times,
           sum(revenue_net_amount) AS revenue
    FROM current_nights
    GROUP BY ALL
)
GROUP BY ALL
HAVING max(times) > 1
