SELECT request_id, reasons = '' AS valid, reasons
FROM (
    SELECT request_id, concat_ws(',',
        if(latitude BETWEEN 52 AND 53, NULL, 'latitude'),
        if(longitude BETWEEN 4.5 AND 5.5, NULL, 'longitude'),
        if(accommodates BETWEEN 1 AND 16 AND accommodates % 1 = 0, NULL, 'accommodates'),
        if(bedrooms BETWEEN 1 AND 10 AND bedrooms % 1 = 0, NULL, 'bedrooms'),
        if(beds BETWEEN 1 AND 16 AND beds % 1 = 0, NULL, 'beds')) AS reasons
    FROM price_requests
)
