SELECT * FROM price_fits WHERE whole_market AND n >= 5 AND intercept IS NOT NULL
