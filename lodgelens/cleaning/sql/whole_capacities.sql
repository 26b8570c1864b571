SELECT id, accommodates, trunc(bedrooms)::INT AS bedrooms, trunc(beds)::INT AS beds
FROM listings
