-- Each hotel's active inventory.
SELECT hotel_id,
       count(*) FILTER (is_active) AS active_rows,
       coalesce(sum(quantity) FILTER (is_active), 0)::BIGINT AS rooms,
       count(DISTINCT room_type_id) FILTER (is_active) AS room_types,
       (SELECT count(*) FROM inventory WHERE is_active) AS all_active_rows
FROM inventory
GROUP BY hotel_id
