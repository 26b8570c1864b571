SELECT measure, count(super) AS n_super, count(other) AS n_other, avg(super) AS mean_super, avg(other) AS mean_other,
    (mean_super - mean_other) / nullif(sqrt(var_samp(super) / n_super + var_samp(other) / n_other), 0) AS t
FROM (SELECT unnest(['price', 'occupancy_rate', 'estimated_revenue']) AS measure) wanted
LEFT JOIN (
    SELECT measure,
        if(host_is_superhost = 't', amount, NULL) AS super,
        if(host_is_superhost = 'f', amount, NULL) AS other
    FROM (SELECT * FROM clean_listings l LEFT JOIN listing_occupancy_revenue m ON listing_id = id)
    UNPIVOT (amount FOR measure IN (price, occupancy_rate, estimated_revenue))
) samples USING (measure)
GROUP BY measure
