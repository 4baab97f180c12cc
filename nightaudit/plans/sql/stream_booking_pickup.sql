-- New bookings and cancellations per hotel and day, once the stream has caught up.
SELECT hotel_id, activity_day,
       count(DISTINCT booked) AS new_reservations, count(DISTINCT cancelled) AS cancellations
FROM (
    SELECT hotel_id, created_at::DATE AS activity_day, reservation_id AS booked
    FROM reservation_imports
    UNION ALL BY NAME
    SELECT hotel_id, updated_at::DATE AS activity_day, reservation_id AS cancelled
    FROM reservation_imports
    WHERE lower(status) = 'cancelled'
)
GROUP BY ALL
