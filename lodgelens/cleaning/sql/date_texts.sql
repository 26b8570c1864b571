-- Every date text in the inputs that names a real day.
SELECT text, TRY_CAST(text AS DATE) AS day
FROM (
    SELECT host_since AS text FROM listings
    UNION SELECT host_since FROM listing_updates
    UNION SELECT date FROM calendar_days
    UNION SELECT date FROM calendar_updates
    UNION SELECT date FROM reviews
)
WHERE regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') AND TRY_CAST(text AS DATE) >= DATE '0001-01-01'
