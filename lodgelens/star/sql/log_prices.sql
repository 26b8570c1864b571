SELECT id AS listing_id, price, ln(price) AS log_price FROM clean_listings
