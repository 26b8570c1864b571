SELECT amenity, count(*) AS listing_count, count(*) / any_value(all_rows) AS listing_share,
    avg(price) AS avg_price_with,
    (any_value(all_prices) - sum(price)) / nullif(any_value(all_rows) - count(*), 0) AS avg_price_without
FROM (
    SELECT price, count(*) OVER () AS all_rows, sum(price) OVER () AS all_prices,
        unnest(list_distinct(TRY_CAST(TRY_CAST(amenities AS JSON) AS VARCHAR[]))) AS amenity
    FROM clean_listings
)
GROUP BY amenity
