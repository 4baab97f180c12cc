-- Arrivals, departures and stay-overs per hotel and day.
-- uses: latest_reservation
SELECT hotel_id, day,
       count(*) FILTER (day = arrival_date) AS arrivals,
       count(*) FILTER (day = departure_date) AS departures,
       count(*) FILTER (day NOT IN (arrival_date, departure_date)) AS stay_overs
FROM (
    SELECT *, arrival_date + unnest(range(departure_date - arrival_date + 1))::INTEGER AS day
    FROM latest_reservation
    WHERE lower(status) NOT IN ('cancelled', 'no_show', 'waiting_list')
      AND arrival_date < departure_date
)
GROUP BY hotel_id, day
