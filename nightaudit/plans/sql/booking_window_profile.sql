-- Lead times and lengths of stay per hotel and arrival month.
-- uses: latest_reservation
WITH months AS (
    SELECT hotel_id, date_trunc('month', arrival_date)::DATE AS arrival_month, count(*) AS n,
           list_sort(list((arrival_date - created_at::DATE)::INTEGER)) AS leads,
           list_sort(list((departure_date - arrival_date)::INTEGER)) AS lengths
    FROM latest_reservation
    WHERE lower(status) <> 'cancelled'
    GROUP BY hotel_id, arrival_month
)
SELECT hotel_id, arrival_month, n AS reservations,
       list_sum(leads) / n AS mean_lead,
       leads[(n + 1) // 2] AS median_lead,
       leads[(9 * n + 9) // 10] AS p90_lead,
       list_sum(lengths) / n AS mean_length,
       lengths[(n + 1) // 2] AS median_length,
       lengths[n] AS max_length
FROM months
