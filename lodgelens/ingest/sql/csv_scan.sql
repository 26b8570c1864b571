SELECT file_name,
    TRY_CAST(fields['id'] AS BIGINT) AS id,
    fields['name'] AS name,
    fields['description'] AS description,
    TRY_CAST(fields['host_id'] AS BIGINT) AS host_id,
    fields['host_name'] AS host_name,
    fields['host_since'] AS host_since,
    fields['host_location'] AS host_location,
    fields['host_response_time'] AS host_response_time,
    fields['host_response_rate'] AS host_response_rate,
    fields['host_acceptance_rate'] AS host_acceptance_rate,
    fields['host_is_superhost'] AS host_is_superhost,
    TRY_CAST(fields['host_listings_count'] AS INT) AS host_listings_count,
    fields['neighbourhood_cleansed'] AS neighbourhood_cleansed,
    fields['room_type'] AS room_type,
    fields['property_type'] AS property_type,
    TRY_CAST(fields['accommodates'] AS INT) AS accommodates,
    TRY_CAST(fields['bedrooms'] AS DOUBLE) AS bedrooms,
    TRY_CAST(fields['beds'] AS DOUBLE) AS beds,
    fields['price'] AS price,
    TRY_CAST(fields['latitude'] AS DOUBLE) AS latitude,
    TRY_CAST(fields['longitude'] AS DOUBLE) AS longitude,
    fields['amenities'] AS amenities
FROM loaded_records
WHERE kind = 'listings'
