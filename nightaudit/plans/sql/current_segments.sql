-- The segments of each current version, with their numbers of copies.
-- uses: latest_reservation, segment_table_overwrite
SELECT hotel_id, reservation_id, stay_date_hash, reservation_hash, status, arrival_date,
       departure_date, start_date, end_date, room_type_id, room_type_name, number_of_adults,
       number_of_children, revenue_gross_amount, revenue_net_amount, fnb_gross_amount,
       fnb_net_amount, copies
FROM latest_reservation
JOIN segment_table_overwrite USING (hotel_id, reservation_id, reservation_hash)
JOIN (
    SELECT hotel_id, reservation_id, reservation_hash, stay_date_hash, count(*) AS copies
    FROM reservation_stay_dates
    GROUP BY ALL
) USING (hotel_id, reservation_id, reservation_hash, stay_date_hash)
