SELECT neighbourhood, date_trunc('month', date)::DATE AS month_start,
    count(*) AS nights, count(*) FILTER (available = 0) AS occupied_nights, avg(1 - available) AS occupancy_rate,
    sum((1 - available) * listing_price) AS revenue, avg((1 - available) * listing_price) AS revenue_per_night
FROM dim_listings l
JOIN clean_calendar c USING (listing_id)
GROUP BY ALL
