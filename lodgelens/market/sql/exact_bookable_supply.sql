SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS free_nights,
    count(DISTINCT listing_id) AS listing_count, count(DISTINCT host_id) AS host_count
FROM dim_listings l
JOIN clean_calendar c USING (listing_id)
WHERE available = 1 AND date IS NOT NULL
GROUP BY ALL
