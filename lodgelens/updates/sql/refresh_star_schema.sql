WITH latest AS (SELECT * FROM stream_latest_availability),
raw AS (
    SELECT 'before' AS snapshot, * FROM listings
    UNION ALL BY NAME SELECT 'after' AS snapshot, * FROM listings ANTI JOIN listing_updates USING (id)
    UNION ALL BY NAME SELECT 'after' AS snapshot, * FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, update_id DESC) = 1
),
days AS (
    SELECT 'before' AS snapshot, listing_id AS id, available FROM clean_calendar
    UNION ALL SELECT 'after', listing_id, available FROM clean_calendar c ANTI JOIN latest USING (listing_id, date)
    UNION ALL SELECT 'after', listing_id, available FROM latest
),
kept AS (
    SELECT raw.*, neighbourhood_cleansed AS neighbourhood, amount,
        (host_name, since.day, host_location, host_response_time, response.rate, acceptance.rate, host_is_superhost,
            host_listings_count) AS host
    FROM raw
    JOIN price_texts p ON p.text = price
    LEFT JOIN date_texts since ON since.text = host_since
    LEFT JOIN rate_texts response ON response.text = host_response_rate
    LEFT JOIN rate_texts acceptance ON acceptance.text = host_acceptance_rate
    WHERE latitude BETWEEN 52 AND 53 AND longitude BETWEEN 4.5 AND 5.5 AND amount > 0
),
hosts AS (SELECT snapshot, host_id, count(DISTINCT host) AS versions FROM kept GROUP BY ALL),
totals AS (
    SELECT snapshot, id, count(*) AS total, sum(1 - available) AS taken, sum((1 - available) * amount) AS earned
    FROM kept
    JOIN days USING (snapshot, id)
    GROUP BY ALL
),
described AS (
    SELECT *,
        row_number() OVER (PARTITION BY snapshot, neighbourhood, id) = 1 AS new_id,
        row_number() OVER (PARTITION BY snapshot, neighbourhood, host_id) = 1 AS new_host
    FROM kept
    LEFT JOIN hosts USING (snapshot, host_id)
    LEFT JOIN totals USING (snapshot, id)
)
SELECT snapshot, neighbourhood, count(*) AS listing_count,
    avg(((taken * 20000 + total) // (2 * total)) / 10000) AS avg_occupancy_rate, avg(round(earned, 2)) AS avg_revenue,
    coalesce(sum(versions) FILTER (new_host), 0)::BIGINT AS host_rows,
    coalesce(sum(total) FILTER (new_id), 0)::BIGINT AS nights,
    coalesce(sum(earned) FILTER (new_id), 0) AS revenue
FROM described
GROUP BY ALL
