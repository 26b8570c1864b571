-- Step 0 is the export. A period is a run of consecutive steps at which an id holds the same version.
WITH scrapes AS (
    SELECT * FROM listing_updates QUALIFY row_number() OVER (PARTITION BY id, scraped_at ORDER BY update_id DESC) = 1
),
steps AS (
    SELECT *, 0 AS step FROM listings
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at) AS step FROM scrapes
),
held AS (
    SELECT DISTINCT id, host_id, neighbourhood_cleansed AS neighbourhood, room_type, accommodates, amount, step
    FROM steps
    JOIN price_texts p ON p.text = price
    WHERE latitude BETWEEN 52 AND 53 AND longitude BETWEEN 4.5 AND 5.5 AND amount > 0
),
runs AS (
    SELECT * EXCLUDE (step), min(step) AS first_step, max(step) AS last_step
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY id, host_id, neighbourhood, room_type, accommodates, amount ORDER BY step) AS run
        FROM held
    )
    GROUP BY ALL
)
SELECT r.id AS listing_id, r.host_id, r.neighbourhood, r.room_type, r.accommodates, r.amount AS listing_price,
    opening.scraped_at AS valid_from, closing.scraped_at AS valid_to, opening.update_id
FROM runs r
LEFT JOIN steps opening ON opening.id = r.id AND opening.step = nullif(first_step, 0)
LEFT JOIN steps closing ON closing.id = r.id AND closing.step = last_step + 1
