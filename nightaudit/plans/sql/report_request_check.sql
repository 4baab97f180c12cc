-- Each request's normalized arguments and file name, or its first bad argument.
-- uses: typed_requests
SELECT request_id, bad_argument, from_date, to_date,
       len(list_distinct(excluded))::INTEGER AS excluded_days, export_type,
       concat('kpi_', hotel_id, strftime(from_date, '_%Y_%m_%d_to'),
              strftime(to_date, '_%Y_%m_%d.'), lower(export_type)) AS file_name
FROM typed_requests
WHERE bad_argument IS NULL
UNION ALL BY NAME
SELECT request_id, bad_argument FROM typed_requests WHERE bad_argument IS NOT NULL
