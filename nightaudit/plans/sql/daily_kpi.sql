-- The standard daily figures.
-- uses: nightly_totals
SELECT hotel_id, night_of_stay,
       round(10000 * occupied_rooms / (SELECT count(*) FROM inventory WHERE is_active)) / 100
           AS occupancy_percentage,
       total_net_revenue, adr
FROM nightly_totals
