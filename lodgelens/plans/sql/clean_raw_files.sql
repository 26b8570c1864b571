WITH listings AS MATERIALIZED (SELECT * FROM csv_scan),
calendar_days AS MATERIALIZED (SELECT * FROM csv_partitioned_scan)
SELECT 'listings' AS table_name, (SELECT count(*) FROM listings) AS rows_read, count(*) AS rows_written,
    count(DISTINCT id) AS distinct_keys, count(*) - count(host_since) AS null_dates
FROM clean_listings
UNION ALL SELECT 'calendar', count(*), count(*), count(DISTINCT listing_id), count(*) - count(date) FROM clean_calendar
UNION ALL SELECT 'neighbourhoods', count(*), count(*), count(DISTINCT neighbourhood), 0 FROM neighbourhoods
