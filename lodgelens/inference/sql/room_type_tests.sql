-- Welch's test for the whole market and for each neighbourhood. The p-value sums the power series
-- of the incomplete beta function, from whichever end converges quickly.
WITH samples AS (
    SELECT grouping(neighbourhood) = 1 AS whole_market, neighbourhood,
        count(home) AS n_entire, count(room) AS n_private, avg(home) AS mean_entire, avg(room) AS mean_private,
        var_samp(home) AS v1, var_samp(room) AS v2
    FROM (
        SELECT neighbourhood,
            CASE WHEN lower(room_type) = 'entire home/apt' THEN price END AS home,
            CASE WHEN lower(room_type) = 'private room' THEN price END AS room
        FROM analysis_rows
    )
    GROUP BY ROLLUP (neighbourhood)
),
tested AS (
    SELECT *, nullif(v1 / n_entire + v2 / n_private, 0) AS spread,
        (mean_entire - mean_private) / sqrt(spread) AS t,
        spread ^ 2 / ((v1 / n_entire) ^ 2 / (n_entire - 1) + (v2 / n_private) ^ 2 / (n_private - 1)) AS df,
        ((n_entire - 1) * v1 + (n_private - 1) * v2) / (n_entire + n_private - 2) AS pooled
    FROM samples
),
series AS (
    SELECT *, abs(t) < 3 AS mirrored,
        if(mirrored, 0.5, df / 2) AS a, if(mirrored, df / 2, 0.5) AS b, if(mirrored, t * t, df) / (df + t * t) AS x
    FROM tested
)
SELECT whole_market, neighbourhood, n_entire, n_private, mean_entire, mean_private, t, df,
    abs(mirrored::INT - list_sum([
        exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(greatest(x, 1e-300)) + b * ln(1 - x))
        FOR k IN range((5 * df)::INT + 500)])) AS p_value,
    if(pooled = 0, 0, (mean_entire - mean_private) / sqrt(pooled)) AS cohens_d
FROM series
