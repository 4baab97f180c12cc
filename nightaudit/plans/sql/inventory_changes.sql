-- The room types that each snapshot added, removed or resized.
WITH snapshots AS (
    SELECT ingested_at AS snapshot_at, lag(ingested_at) OVER (ORDER BY ingested_at) AS previous_at
    FROM (SELECT DISTINCT ingested_at FROM inventory)
    QUALIFY previous_at IS NOT NULL
), earlier AS (
    SELECT snapshot_at, hotel_id, room_type_id, sum(quantity)::BIGINT AS old_quantity
    FROM snapshots JOIN inventory ON ingested_at = previous_at
    GROUP BY ALL
), later AS (
    SELECT snapshot_at, hotel_id, room_type_id, sum(quantity)::BIGINT AS new_quantity
    FROM snapshots JOIN inventory ON ingested_at = snapshot_at
    GROUP BY ALL
)
SELECT snapshot_at, hotel_id, room_type_id,
       CASE WHEN old_quantity IS NULL THEN 'added'
            WHEN new_quantity IS NULL THEN 'removed'
            ELSE 'resized'
       END AS change_kind,
       old_quantity, new_quantity
FROM earlier
FULL JOIN later USING (snapshot_at, hotel_id, room_type_id)
WHERE room_type_id IS NOT NULL AND old_quantity IS DISTINCT FROM new_quantity
