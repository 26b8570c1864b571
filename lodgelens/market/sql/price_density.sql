SELECT point::INT AS point, x,
    avg(exp(-pow((x - price) / h, 2) / 2) / sqrt(2 * pi()) / h) AS density,
    density * count(*) * (max(price) - min(price)) / 40 AS scaled
FROM (
    SELECT *, low + (high - low) * (point - 1) / 199 AS x
    FROM (
        SELECT price, min(price) OVER () AS low, max(price) OVER () AS high,
            stddev_samp(price) OVER () * pow(count(*) OVER (), -0.2) AS h, unnest(range(1, 201)) AS point
        FROM capped_prices
    )
    WHERE low < high
)
GROUP BY point, x
