-- The p-value is summed as in room_type_tests. The critical value is the Cornish-Fisher expansion
-- around the normal quantile z, good to nine digits from about 50 rows up.
WITH terms AS (
    SELECT n - 4.0::DOUBLE AS df, 1.959963984540054::DOUBLE AS z,
        unnest(['const', 'accommodates', 'bedrooms', 'beds']) AS term,
        unnest([intercept, coef_accommodates, coef_bedrooms, coef_beds]) AS estimate,
        sqrt(rss / (n - 4) * unnest([
            1 / n + inv_aa * mean_a ^ 2 + inv_bb * mean_b ^ 2 + inv_cc * mean_c ^ 2
                + 2 * (inv_ab * mean_a * mean_b + inv_ac * mean_a * mean_c + inv_bc * mean_b * mean_c),
            inv_aa, inv_bb, inv_cc])) AS std_error
    FROM market_fit
),
series AS (
    SELECT *, estimate / std_error AS t, abs(t) < 3 AS mirrored,
        if(mirrored, 0.5, df / 2) AS a, if(mirrored, df / 2, 0.5) AS b, if(mirrored, t * t, df) / (df + t * t) AS x,
        z + (z ^ 3 + z) / (4 * df) + (5 * z ^ 5 + 16 * z ^ 3 + 3 * z) / (96 * df ^ 2)
            + (3 * z ^ 7 + 19 * z ^ 5 + 17 * z ^ 3 - 15 * z) / (384 * df ^ 3)
            + (79 * z ^ 9 + 776 * z ^ 7 + 1482 * z ^ 5 - 1920 * z ^ 3 - 945 * z) / (92160 * df ^ 4) AS critical
    FROM terms
),
tails AS (
    SELECT *, abs(mirrored::INT - list_sum([
        exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(x) + b * ln(1 - x))
        FOR k IN range((5 * df)::INT + 500)])) AS tail
    FROM series
)
SELECT term, estimate, std_error, t, if(tail < 1e-300, 0, tail) AS p_value,
    estimate - critical * std_error AS ci_low, estimate + critical * std_error AS ci_high
FROM tails
