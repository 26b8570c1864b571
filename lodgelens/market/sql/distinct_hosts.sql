SELECT count(DISTINCT host_id) AS total_hosts FROM clean_listings
