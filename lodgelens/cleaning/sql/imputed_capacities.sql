SELECT id,
    coalesce(l.bedrooms, median(l.bedrooms) OVER (), 1) AS bedrooms,
    coalesce(l.beds, median(l.beds) OVER ()) AS beds,
    l.bedrooms IS NULL AS bedrooms_imputed,
    l.beds IS NULL AS beds_imputed
FROM listings l
