WITH kept AS (SELECT * FROM dim_listings WHERE host_id IS NOT NULL),
hosts AS (
    SELECT host_id, listing_count, avg_price, occupancy_rate, coalesce(earned, 0) AS revenue
    FROM (
        SELECT host_id, count(DISTINCT listing_id) AS listing_count, avg(listing_price) AS avg_price
        FROM kept GROUP BY host_id
    ) offers
    LEFT JOIN (
        SELECT host_id, avg(1 - available) AS occupancy_rate, round(sum((1 - available) * listing_price), 2) AS earned
        FROM kept JOIN clean_calendar c USING (listing_id) GROUP BY host_id
    ) nights USING (host_id)
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM hosts
