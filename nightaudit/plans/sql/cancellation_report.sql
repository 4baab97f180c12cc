-- Cancellations and no-shows per hotel and arrival month.
-- uses: latest_reservation, reservation_nights
SELECT hotel_id, date_trunc('month', arrival_date)::DATE AS arrival_month,
       count(*) AS reservations,
       count(*) FILTER (lower(status) = 'cancelled') AS cancelled,
       count(*) FILTER (lower(status) = 'no_show') AS no_shows,
       cancelled / reservations AS cancellation_rate,
       no_shows / reservations AS no_show_rate,
       coalesce(sum(nights), 0)::BIGINT AS cancelled_nights,
       coalesce(sum(revenue), 0) AS cancelled_net_revenue
FROM latest_reservation
LEFT JOIN (
    SELECT hotel_id, reservation_id, count(*) AS nights, sum(revenue_net_amount) AS revenue
    FROM reservation_nights
    WHERE is_cancelled
    GROUP BY ALL
) USING (hotel_id, reservation_id)
GROUP BY hotel_id, arrival_month
