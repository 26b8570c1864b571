SELECT id, latitude, longitude
FROM listings
WHERE latitude BETWEEN 52 AND 53 AND longitude BETWEEN 4.5 AND 5.5
