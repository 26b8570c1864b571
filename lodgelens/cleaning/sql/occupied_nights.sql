SELECT listing_id, (available = 0)::INT AS occupied, count(*) AS calendar_rows
FROM clean_calendar
GROUP BY ALL
