SELECT count(*) AS total_listings, count(DISTINCT host_id) AS total_hosts,
    round(avg(listing_price), 2) AS avg_price,
    round(avg(occupancy_rate) * 100, 2) AS avg_occupancy,
    round(avg(estimated_revenue), 2) AS avg_revenue
FROM enrich_listings
