SELECT n, 3 AS df_model, n - 4 AS df_resid,
    1 - rss / tss AS r_squared,
    1 - (rss / tss) * (n - 1) / (n - 4) AS adj_r_squared,
    ((tss - rss) / 3) / (rss / (n - 4)) AS f_statistic,
    if(tail < 1e-300, 0, tail) AS f_p_value,
    -(n / 2) * (ln(2 * pi() * rss / n) + 1) AS log_likelihood,
    8 - 2 * log_likelihood AS aic,
    4 * ln(n) - 2 * log_likelihood AS bic
FROM (
    SELECT *, list_sum([
        exp(lgamma(a + 1.5 + k) - lgamma(a + k + 1) - lgamma(1.5) + (a + k) * ln(x) + 1.5 * ln(1 - x))
        FOR k IN range((50 / (1 - x))::INT)]) AS tail
    FROM (SELECT n, rss, tss, (n - 4) / 2 AS a, rss / tss AS x FROM market_fit)
)
