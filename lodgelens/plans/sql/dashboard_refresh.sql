SELECT 'kpis' AS data_set, count(*) AS row_count, min(avg_price) AS min_price, max(avg_price) AS max_price
FROM market_kpis
UNION ALL SELECT 'room_prices', count(*), min(price), max(price) FROM capped_prices
UNION ALL SELECT 'daily_trend', count(*), min(avg_price), max(avg_price) FROM daily_price_trend
UNION ALL SELECT 'map_points', count(*), min(price), max(price) FROM clean_listings WHERE price < 1000
UNION ALL SELECT 'ranking', count(*), min(avg_price), max(avg_price) FROM neighbourhood_ranking
