-- The daily figures that each valid request asks for.
-- uses: typed_requests, daily_kpi
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY night_of_stay DESC)::INTEGER AS line_no,
       daily_kpi.*
FROM typed_requests
JOIN daily_kpi USING (hotel_id)
WHERE bad_argument IS NULL
  AND night_of_stay BETWEEN from_date AND to_date
  AND NOT list_contains(excluded, night_of_stay)
