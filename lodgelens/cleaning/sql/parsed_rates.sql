SELECT id, l.host_response_rate AS raw_host_response_rate, l.host_acceptance_rate AS raw_host_acceptance_rate,
    response.rate AS host_response_rate, acceptance.rate AS host_acceptance_rate
FROM listings l
LEFT JOIN rate_texts response ON response.text = l.host_response_rate
LEFT JOIN rate_texts acceptance ON acceptance.text = l.host_acceptance_rate
