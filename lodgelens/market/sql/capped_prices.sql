SELECT listing_id, room_type, listing_price AS price, neighbourhood FROM dim_listings WHERE listing_price < 800
