SELECT id AS listing_id, name, host_id, neighbourhood_cleansed AS neighbourhood, room_type, property_type,
    accommodates, bedrooms, beds, price AS listing_price, latitude, longitude, amenities
FROM clean_listings
