SELECT listing_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS nights
FROM (
    SELECT listing_id, date, date - (row_number() OVER (PARTITION BY listing_id ORDER BY date))::INT AS stretch
    FROM (SELECT DISTINCT listing_id, date FROM clean_calendar WHERE available = 0 AND date IS NOT NULL)
)
GROUP BY listing_id, stretch
