SELECT r.*, intercept + coef_accommodates * accommodates + coef_bedrooms * bedrooms + coef_beds * beds AS fitted
FROM analysis_rows r
JOIN market_fit f ON f.whole_market
