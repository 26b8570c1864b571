SELECT l.*, occupancy_rate, estimated_revenue
FROM dim_listings l
LEFT JOIN listing_occupancy_revenue m USING (listing_id)
