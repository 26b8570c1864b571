SELECT c.available AS raw_available, count(*) AS calendar_rows,
    (c.available IS NOT DISTINCT FROM 't')::TINYINT AS available
FROM calendar_days c
GROUP BY c.available
