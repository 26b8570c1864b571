SELECT ['both', 'neighbourhood', 'room_type', 'all'][grouping(neighbourhood, room_type) + 1] AS grain,
    neighbourhood, room_type, count(*) AS listing_count, count(DISTINCT host_id) AS host_count,
    avg(listing_price) AS avg_price, avg(occupancy_rate) AS avg_occupancy_rate, avg(estimated_revenue) AS avg_revenue
FROM enrich_listings
GROUP BY CUBE (neighbourhood, room_type)
HAVING count(*) > 0
