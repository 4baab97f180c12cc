-- Every night of every distinct segment, whatever its version.
-- uses: segment_table_overwrite
SELECT * EXCLUDE (created_at, updated_at, ingested_at),
       start_date + unnest(range(end_date - start_date + 1))::INTEGER AS stay_night,
       NOT EXISTS (
           FROM inventory
           WHERE is_active AND hotel_id = segment.hotel_id AND room_type_id = segment.room_type_id
       ) AS is_inventory_mismatched
FROM segment_table_overwrite AS segment
