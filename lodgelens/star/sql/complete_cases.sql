SELECT listing_id, listing_price AS price, ln(listing_price) AS log_price, latitude, longitude, accommodates,
    trunc(bedrooms)::INT AS bedrooms, trunc(beds)::INT AS beds, occupancy_rate, estimated_revenue
FROM enrich_listings
WHERE accommodates + bedrooms + beds + occupancy_rate IS NOT NULL
