SELECT 'dim_hosts' AS table_name, count(*) AS row_count FROM dim_hosts
UNION ALL SELECT 'dim_listings', count(*) FROM dim_listings
UNION ALL SELECT 'fact_calendar', count(*) FROM fact_calendar
