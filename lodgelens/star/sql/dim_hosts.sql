SELECT DISTINCT host_id, host_name, host_since, host_location, host_response_time, host_response_rate,
    host_acceptance_rate, host_is_superhost, host_listings_count AS host_total_listings_count
FROM clean_listings
WHERE host_id IS NOT NULL
