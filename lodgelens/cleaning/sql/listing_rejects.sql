SELECT id, price AS raw_price, latitude, longitude, concat_ws(',',
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'coordinates_missing'
         WHEN latitude NOT BETWEEN 52 AND 53 OR longitude NOT BETWEEN 4.5 AND 5.5 THEN 'outside_box' END,
    CASE WHEN price IS NULL THEN 'price_missing'
         WHEN amount IS NULL THEN 'price_unreadable'
         WHEN amount <= 0 THEN 'price_not_positive' END) AS reasons
FROM listings
LEFT JOIN price_texts p ON p.text = price
WHERE reasons <> ''
