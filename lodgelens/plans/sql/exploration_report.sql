SELECT 'histogram' AS chart, NULL::VARCHAR AS series, bin AS point, n::DOUBLE AS value FROM price_histogram
UNION ALL SELECT 'density', NULL, point, scaled FROM price_density
UNION ALL SELECT 'box', room_type, unnest([1, 2, 3, 4, 5]), unnest([whisker_low, q1, median, q3, whisker_high])
FROM price_box_stats
UNION ALL SELECT 'trend', date::VARCHAR, (row_number() OVER (ORDER BY date NULLS LAST))::INT, avg_price
FROM daily_price_trend
