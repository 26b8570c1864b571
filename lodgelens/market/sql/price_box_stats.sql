SELECT room_type, count(*) AS n,
    least(q1, min(price) FILTER (price >= fence_low)) AS whisker_low,
    q1, median, q3,
    greatest(q3, max(price) FILTER (price <= fence_high)) AS whisker_high,
    count(*) FILTER (price < fence_low OR price > fence_high) AS outliers
FROM fenced_prices
GROUP BY room_type, q1, median, q3
