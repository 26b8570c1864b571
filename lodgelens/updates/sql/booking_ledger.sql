WITH history AS MATERIALIZED (SELECT * FROM listing_history),
updates AS (
    SELECT DISTINCT update_id, scraped_at, listing_id, d.day AS date, available IS DISTINCT FROM 't' AS occupied
    FROM calendar_updates u
    JOIN date_texts d ON d.text = u.date
),
starts AS (SELECT listing_id, date, min(available) = 0 AS at_start FROM clean_calendar GROUP BY ALL),
events AS (
    SELECT updates.*
    FROM updates
    LEFT JOIN starts USING (listing_id, date)
    QUALIFY occupied <> coalesce(
        lag(occupied) OVER (PARTITION BY listing_id, date ORDER BY scraped_at, update_id), at_start, false)
),
priced AS (
    SELECT e.*,
        max(listing_price) FILTER (valid_from IS NULL) AS start_price,
        max(listing_price) FILTER (
            coalesce(valid_from <= scraped_at, true) AND coalesce(scraped_at < valid_to, true)) AS price
    FROM events e
    LEFT JOIN history USING (listing_id)
    GROUP BY ALL
)
SELECT update_id, listing_id, date, if(occupied, 'booked', 'cancelled') AS event,
    (date - scraped_at::DATE)::INT AS lead_days,
    if(occupied, price,
        -lag(price, 1, start_price) OVER (PARTITION BY listing_id, date ORDER BY scraped_at, update_id)) AS amount
FROM priced
