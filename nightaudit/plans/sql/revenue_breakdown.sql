-- Each hotel month's room and food-and-beverage revenue.
-- uses: counted_nights
SELECT hotel_id, stay_month,
       sum(revenue_gross_amount) AS room_gross,
       sum(revenue_net_amount) AS room_net,
       sum(coalesce(fnb_gross_amount, 0)) AS fnb_gross,
       sum(coalesce(fnb_net_amount, 0)) AS fnb_net,
       room_gross + fnb_gross - room_net - fnb_net AS tax,
       sum(number_of_adults)::BIGINT AS adult_nights,
       sum(number_of_children)::BIGINT AS child_nights,
       (room_net + fnb_net) / nullif(adult_nights + child_nights, 0) AS net_per_guest_night
FROM counted_nights
GROUP BY hotel_id, stay_month
