WITH prices AS (SELECT price FROM capped_prices),
span AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS margin, min(price) - margin AS low, max(price) + margin AS high
    FROM prices HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, low + (high - low) * (bin - 1) / 40 AS bin_low, low + (high - low) * bin / 40 AS bin_high
    FROM (SELECT *, unnest(range(1, 41)) AS bin FROM span)
)
SELECT bin, bin_low, bin_high, count(price) AS n
FROM bins
LEFT JOIN prices ON price >= bin_low AND (price < bin_high OR bin = 40)
GROUP BY ALL
