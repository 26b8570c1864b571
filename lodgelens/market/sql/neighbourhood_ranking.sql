SELECT neighbourhood, count(*) AS listing_count,
    round(avg(listing_price), 2) AS avg_price,
    round(avg(occupancy_rate) * 100, 2) AS average_occupancy_rate,
    round(avg(estimated_revenue), 2) AS average_annual_revenue,
    (rank() OVER (ORDER BY avg_price DESC))::INT AS price_rank
FROM enrich_listings
GROUP BY neighbourhood
ORDER BY price_rank, neighbourhood
