-- Each hotel month by booking channel.
-- uses: counted_nights
WITH named AS (
    SELECT *, regexp_replace(source_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name
    FROM counted_nights
)
SELECT hotel_id, stay_month, coalesce(nullif(lower(name), ''), 'unknown') AS channel,
       count(*) AS room_nights, count(DISTINCT reservation_id) AS reservations,
       sum(revenue_net_amount) AS net_revenue, net_revenue / room_nights AS adr,
       count(*) / sum(count(*)) OVER (PARTITION BY hotel_id, stay_month) AS night_share
FROM named
GROUP BY hotel_id, stay_month, channel
