-- Each hotel's ten best nights.
-- uses: daily_kpi
SELECT hotel_id,
       row_number() OVER (
           PARTITION BY hotel_id ORDER BY total_net_revenue DESC, night_of_stay DESC
       )::INTEGER AS revenue_rank,
       night_of_stay, total_net_revenue, adr
FROM daily_kpi
QUALIFY revenue_rank <= 10
