WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM enrich_listings),
nearest AS (
    SELECT a.n, b.listing_id, b.listing_price, b.occupancy_rate,
        round(2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))::INT AS metres,
        row_number() OVER (PARTITION BY a.n ORDER BY metres, b.listing_id, b.listing_price) AS place
    FROM numbered a
    JOIN numbered b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.listing_id <> b.listing_id
    QUALIFY place <= 10
)
SELECT a.listing_id, a.listing_price, a.occupancy_rate, count(place)::INT AS comparables,
    string_agg(b.listing_id::VARCHAR, ',' ORDER BY place) AS comparable_ids, max(metres) AS farthest_m,
    median(b.listing_price) AS median_price, avg(b.occupancy_rate) AS avg_occupancy_rate
FROM numbered a
LEFT JOIN nearest b USING (n)
GROUP BY n, a.listing_id, a.listing_price, a.occupancy_rate
