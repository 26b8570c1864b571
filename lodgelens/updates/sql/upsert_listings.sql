WITH merged AS (
    SELECT *, 'untouched' AS outcome FROM listings ANTI JOIN listing_updates USING (id)
    UNION ALL BY NAME
    SELECT *, if(id IN (SELECT id FROM listings), 'updated', 'inserted') AS outcome
    FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, update_id DESC) = 1
)
SELECT id AS listing_id, name, host_id, neighbourhood_cleansed AS neighbourhood, room_type, property_type, accommodates,
    coalesce(m.bedrooms, (SELECT median(bedrooms) FROM merged), 1) AS bedrooms,
    coalesce(m.beds, (SELECT median(beds) FROM merged)) AS beds,
    amount AS listing_price, latitude, longitude, amenities, update_id, outcome
FROM merged m
JOIN price_texts p ON p.text = price
WHERE latitude BETWEEN 52 AND 53 AND longitude BETWEEN 4.5 AND 5.5 AND amount > 0
