-- Each hotel's gap-free series with trailing sums.
-- uses: nightly_totals
WITH calendar AS (
    SELECT hotel_id,
           min(night_of_stay)
               + unnest(range(max(night_of_stay) - min(night_of_stay) + 1))::INTEGER
               AS night_of_stay
    FROM nightly_totals
    GROUP BY hotel_id
), series AS (
    SELECT hotel_id, night_of_stay, coalesce(occupied_rooms, 0) AS occupied_rooms,
           coalesce(total_net_revenue, 0) AS total_net_revenue
    FROM calendar
    LEFT JOIN nightly_totals USING (hotel_id, night_of_stay)
)
SELECT *,
       sum(occupied_rooms) OVER (days ROWS 6 PRECEDING)::BIGINT AS rooms_7d,
       sum(total_net_revenue) OVER (days ROWS 6 PRECEDING) AS revenue_7d,
       sum(occupied_rooms) OVER (days ROWS 27 PRECEDING)::BIGINT AS rooms_28d,
       sum(total_net_revenue) OVER (days ROWS 27 PRECEDING) AS revenue_28d,
       revenue_28d / nullif(rooms_28d, 0) AS adr_28d,
       total_net_revenue - lag(total_net_revenue, 7) OVER days AS revenue_change_7d
FROM series
WINDOW days AS (PARTITION BY hotel_id ORDER BY night_of_stay)
