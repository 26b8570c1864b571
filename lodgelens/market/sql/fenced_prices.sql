-- Every capped price beside its room type's quartiles and fences.
SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM (
    SELECT listing_id, room_type, price,
        quantile_cont(price, 0.25) OVER rooms AS q1,
        quantile_cont(price, 0.5) OVER rooms AS median,
        quantile_cont(price, 0.75) OVER rooms AS q3
    FROM capped_prices
    WINDOW rooms AS (PARTITION BY room_type)
)
