WITH latest AS (SELECT * FROM stream_latest_availability),
merged AS (
    SELECT listing_id, available FROM clean_calendar c ANTI JOIN latest USING (listing_id, date)
    UNION ALL SELECT listing_id, available FROM latest
)
SELECT listing_id, count(*) AS total_days, count(*) FILTER (available = 0) AS occupied_days,
    ((occupied_days * 20000 + total_days) // (2 * total_days)) / 10000 AS occupancy_rate,
    round(sum((1 - available) * listing_price), 2) AS estimated_revenue
FROM merged
JOIN dim_listings l USING (listing_id)
GROUP BY listing_id
