SELECT * EXCLUDE (whole_market) REPLACE (if(p_value < 1e-300, 0, p_value) AS p_value)
FROM room_type_tests
WHERE NOT whole_market AND n_entire >= 2 AND n_private >= 2
