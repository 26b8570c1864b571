SELECT count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM (SELECT exp(fitted) - price AS miss FROM fitted_rows)
HAVING count(*) > 0
