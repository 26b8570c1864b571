SELECT listing_id, d.day AS date, (u.available IS NOT DISTINCT FROM 't')::TINYINT AS available, update_id
FROM calendar_updates u
JOIN date_texts d ON d.text = u.date
QUALIFY row_number() OVER (PARTITION BY listing_id, d.day ORDER BY scraped_at DESC, update_id DESC) = 1
