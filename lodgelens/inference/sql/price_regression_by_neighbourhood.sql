SELECT neighbourhood, n, intercept, coef_accommodates, coef_bedrooms, coef_beds, 1 - rss / nullif(tss, 0) AS r_squared
FROM price_fits
WHERE NOT whole_market AND n >= 10
