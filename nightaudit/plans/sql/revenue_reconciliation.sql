-- The fate of every stored segment row.
-- uses: latest_reservation, overlapping_reservations
WITH numbered AS (
    SELECT *, greatest(end_date - start_date + 1, 0) AS nights,
           row_number() OVER (
               PARTITION BY hotel_id, reservation_id, reservation_hash, stay_date_hash
               ORDER BY ingested_at DESC
           ) AS copy_no
    FROM reservation_stay_dates
), judged AS (
    SELECT s.*,
           CASE WHEN NOT EXISTS (
                    FROM reservation_imports AS h
                    WHERE h.hotel_id = s.hotel_id AND h.reservation_id = s.reservation_id
                      AND h.reservation_hash = s.reservation_hash
                ) THEN 'no_header'
                WHEN s.reservation_hash <> latest.reservation_hash THEN 'superseded'
                WHEN copy_no > 1 THEN 'copy'
                WHEN repeated_nights > 0 THEN 'overlap'
                WHEN lower(status) = 'cancelled' THEN 'cancelled'
                WHEN NOT EXISTS (
                    FROM inventory AS i
                    WHERE is_active AND i.hotel_id = s.hotel_id AND i.room_type_id = s.room_type_id
                ) THEN 'mismatched'
                ELSE 'counted'
           END AS fate
    FROM numbered AS s
    LEFT JOIN latest_reservation AS latest USING (hotel_id, reservation_id)
    LEFT JOIN overlapping_reservations USING (hotel_id, reservation_id)
)
SELECT hotel_id, fate, count(*) AS segments, sum(nights)::BIGINT AS room_nights,
       sum(nights * revenue_net_amount::DECIMAL(38, 2)) AS net_revenue
FROM judged
GROUP BY ALL
