SELECT id AS listing_id, latitude, longitude, price, room_type FROM clean_listings WHERE price BETWEEN 50 AND 400
