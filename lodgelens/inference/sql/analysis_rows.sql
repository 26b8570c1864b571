SELECT listing_id, neighbourhood, room_type, accommodates, bedrooms, beds,
    listing_price AS price, ln(listing_price) AS log_price
FROM dim_listings
WHERE accommodates + bedrooms + beds IS NOT NULL
