SELECT listing_id, date, available, listing_price AS price, (1 - available)::INT AS occupied
FROM clean_calendar c
JOIN dim_listings l USING (listing_id)
