SELECT c.date AS raw_date, count(*) AS calendar_rows, d.day AS date
FROM calendar_days c
LEFT JOIN date_texts d ON d.text = c.date
GROUP BY c.date, d.day
