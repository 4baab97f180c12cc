-- Prices that are not positive, or over three times above or below their room type's median.
-- uses: current_segments
WITH priced AS (
    SELECT *, (revenue_net_amount::DECIMAL(38, 2) * 100)::BIGINT AS cents,
           median(cents) FILTER (cents > 0) OVER (PARTITION BY hotel_id, room_type_id) AS usual
    FROM current_segments
    WHERE lower(status) <> 'cancelled'
)
SELECT hotel_id, reservation_id, stay_date_hash, room_type_id, start_date, revenue_net_amount,
       usual / 100 AS median_rate,
       CASE WHEN cents <= 0 THEN 'not_positive'
            WHEN cents > 3 * usual THEN 'high'
            WHEN 3 * cents < usual THEN 'low'
       END AS finding
FROM priced
WHERE finding IS NOT NULL
