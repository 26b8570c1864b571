SELECT l.* REPLACE (
    since.day AS host_since,
    response.rate AS host_response_rate,
    acceptance.rate AS host_acceptance_rate,
    coalesce(l.bedrooms, (SELECT median(bedrooms) FROM listings), 1) AS bedrooms,
    coalesce(l.beds, (SELECT median(beds) FROM listings)) AS beds,
    p.amount AS price)
FROM listings l
JOIN price_texts p ON p.text = l.price
LEFT JOIN date_texts since ON since.text = l.host_since
LEFT JOIN rate_texts response ON response.text = l.host_response_rate
LEFT JOIN rate_texts acceptance ON acceptance.text = l.host_acceptance_rate
WHERE latitude BETWEEN 52 AND 53 AND longitude BETWEEN 4.5 AND 5.5 AND p.amount > 0
