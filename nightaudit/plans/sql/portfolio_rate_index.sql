-- Each hotel's mean rate against that of the other hotels on the same night.
-- uses: nightly_totals
SELECT hotel_id, night_of_stay,
       total_net_revenue / occupied_rooms AS hotel_rate,
       count(*) OVER rivals AS other_hotels,
       sum(total_net_revenue) OVER rivals / sum(occupied_rooms) OVER rivals AS others_rate,
       hotel_rate * 100 / nullif(others_rate, 0) AS rate_index
FROM nightly_totals
WINDOW rivals AS (
    PARTITION BY night_of_stay
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
