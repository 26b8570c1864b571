SELECT floor(p.latitude * 100)::INT AS cell_row, floor(p.longitude * 100)::INT AS cell_col,
    count(*) AS listing_count, avg(price) AS avg_price, median(price) AS median_price,
    avg(p.latitude) AS latitude, avg(p.longitude) AS longitude
FROM geo_price_band p
GROUP BY cell_row, cell_col
