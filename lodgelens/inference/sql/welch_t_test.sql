SELECT n_entire, n_private, mean_entire, mean_private, t, df,
    if(r.p_value < 1e-300, 0, r.p_value) AS p_value, r.p_value < 0.05 AS reject_null, cohens_d
FROM room_type_tests r
WHERE whole_market AND n_entire > 0 AND n_private > 0
