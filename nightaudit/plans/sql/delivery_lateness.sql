-- How late each hotel's versions were first loaded.
WITH loads AS (
    SELECT DISTINCT ON (hotel_id, reservation_id, reservation_hash)
           *, epoch_us(ingested_at) - epoch_us(updated_at) AS micros
    FROM reservation_imports
    ORDER BY ingested_at
)
SELECT hotel_id, count(*) AS versions,
       count(*) FILTER (EXISTS (
           FROM loads AS other
           WHERE other.hotel_id = this.hotel_id AND other.reservation_id = this.reservation_id
             AND other.ingested_at < this.ingested_at AND other.updated_at > this.updated_at
       )) AS stale_versions,
       count(*) FILTER (micros > 86400000000) AS late_versions,
       median(micros) / 1e6 AS median_delay,
       max(micros) / 1e6 AS max_delay
FROM loads AS this
GROUP BY hotel_id
