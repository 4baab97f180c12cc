-- The lines of the CSV file of each request for one.
-- uses: report_request_check, kpi_report
SELECT request_id, file_name, 0 AS line_no,
       'HOTEL_ID,NIGHT_OF_STAY,OCCUPANCY_PERCENTAGE,TOTAL_NET_REVENUE,ADR' AS line_text
FROM report_request_check
WHERE export_type = 'CSV'
UNION ALL
SELECT request_id, file_name, line_no,
       concat_ws(',', hotel_id, night_of_stay, occupancy_percentage,
                 regexp_replace(total_net_revenue::VARCHAR, '0$', ''), adr)
FROM report_request_check
JOIN kpi_report USING (request_id)
WHERE export_type = 'CSV'
