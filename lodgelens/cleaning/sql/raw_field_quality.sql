SELECT table_name, column_name, total_rows, total_rows - present AS missing, present - usable AS unreadable, usable
FROM (
    SELECT 'listings' AS table_name, 'price' AS column_name,
        count(*) AS total_rows, count(price) AS present, count(amount) AS usable
    FROM listings LEFT JOIN price_texts t ON t.text = price
    UNION ALL SELECT 'listings', 'host_since', count(*), count(host_since), count(t.day)
    FROM listings LEFT JOIN date_texts t ON t.text = host_since
    UNION ALL SELECT 'listings', 'host_response_rate', count(*), count(host_response_rate), count(rate)
    FROM listings LEFT JOIN rate_texts t ON t.text = host_response_rate
    UNION ALL SELECT 'listings', 'host_acceptance_rate', count(*), count(host_acceptance_rate), count(rate)
    FROM listings LEFT JOIN rate_texts t ON t.text = host_acceptance_rate
    UNION ALL SELECT 'listings', 'bedrooms', count(*), count(bedrooms), count(bedrooms) FROM listings
    UNION ALL SELECT 'listings', 'beds', count(*), count(beds), count(beds) FROM listings
    UNION ALL SELECT 'calendar_days', 'date', count(*), count(date), count(t.day)
    FROM calendar_days LEFT JOIN date_texts t ON t.text = date
    UNION ALL SELECT 'calendar_days', 'available', count(*), count(available), count(*) FILTER (available IN ('t', 'f'))
    FROM calendar_days
)
