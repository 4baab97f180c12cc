-- Report requests with typed arguments, and the first argument that is bad.
WITH parsed AS (
    SELECT request_id, hotel_id, upper(coalesce(export_type, 'CSV')) AS export_type,
           [
               CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         AND text NOT LIKE '0000%'
                    THEN try_cast(text AS DATE) END
               FOR text IN [from_date, to_date] || coalesce(string_split(exclude_dates, ','), [])
           ] AS dates
    FROM report_requests
)
SELECT request_id, hotel_id, export_type,
       dates[1] AS from_date, dates[2] AS to_date, dates[3:] AS excluded,
       CASE WHEN hotel_id IS NULL THEN 'hotel_id'
            WHEN from_date IS NULL THEN 'from_date'
            WHEN to_date IS NULL THEN 'to_date'
            WHEN list_count(dates) < len(dates) THEN 'exclude_dates'
            WHEN export_type NOT IN ('CSV', 'HTML') THEN 'export_type'
       END AS bad_argument
FROM parsed
