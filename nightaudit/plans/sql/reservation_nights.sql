-- The nights of the current reservations without overlaps.
-- uses: current_nights, overlapping_reservations
SELECT reservation_hash, hotel_id, reservation_id, status, arrival_date, departure_date,
       source_name, source_id, created_at, updated_at, ingested_at, stay_night, start_date,
       end_date, room_type_id, room_type_name, number_of_adults, number_of_children,
       revenue_gross_amount, revenue_net_amount, fnb_gross_amount, fnb_net_amount,
       is_inventory_mismatched, is_cancelled
FROM current_nights
ANTI JOIN overlapping_reservations USING (hotel_id, reservation_id)
