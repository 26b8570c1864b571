SELECT neighbourhood,
    (row_number() OVER (PARTITION BY neighbourhood ORDER BY estimated_revenue DESC, listing_id))::INT AS place,
    listing_id, occupancy_rate, estimated_revenue
FROM (SELECT DISTINCT neighbourhood, listing_id, occupancy_rate, estimated_revenue FROM enrich_listings)
WHERE estimated_revenue IS NOT NULL
QUALIFY place <= 10
