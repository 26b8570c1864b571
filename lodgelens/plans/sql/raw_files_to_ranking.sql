WITH listings AS MATERIALIZED (SELECT * FROM csv_scan),
calendar_days AS MATERIALIZED (SELECT * FROM csv_partitioned_scan)
SELECT * FROM neighbourhood_ranking
