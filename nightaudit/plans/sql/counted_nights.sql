-- The nights that count as occupied rooms.
-- uses: reservation_nights
SELECT *, stay_night AS night_of_stay, date_trunc('month', stay_night)::DATE AS stay_month
FROM reservation_nights
WHERE NOT (is_cancelled OR is_inventory_mismatched)
