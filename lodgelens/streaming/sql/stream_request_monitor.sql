SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour, count(*) AS requests,
    count(*) FILTER (NOT v.valid) AS invalid_requests, avg(accommodates) FILTER (v.valid) AS avg_accommodates
FROM price_requests
JOIN validate_scoring_inputs v USING (request_id)
GROUP BY ALL
