WITH kept AS (SELECT * FROM dim_listings)
SELECT 'repeated_listing_id' AS check_name, count(*) AS violations
FROM (SELECT listing_id FROM kept GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'listing_without_host', count(*) FROM kept WHERE host_id IS NULL
UNION ALL SELECT 'host_with_versions', count(*) FROM (SELECT host_id FROM dim_hosts GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'listing_without_calendar', count(*) FROM kept ANTI JOIN calendar_days USING (listing_id)
UNION ALL SELECT 'calendar_of_unknown_listing', count(*) FROM calendar_days ANTI JOIN listings ON id = listing_id
UNION ALL SELECT 'calendar_of_dropped_listing', count(*) FROM calendar_days
WHERE listing_id IN (SELECT id FROM listings EXCEPT SELECT listing_id FROM kept)
UNION ALL SELECT 'unknown_neighbourhood', count(*) FROM kept ANTI JOIN neighbourhoods USING (neighbourhood)
UNION ALL SELECT 'empty_neighbourhood', count(*) FROM neighbourhoods ANTI JOIN kept USING (neighbourhood)
