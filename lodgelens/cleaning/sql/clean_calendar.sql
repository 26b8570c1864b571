SELECT c.* REPLACE (d.day AS date, (c.available IS NOT DISTINCT FROM 't')::TINYINT AS available)
FROM calendar_days c
LEFT JOIN date_texts d ON d.text = c.date
