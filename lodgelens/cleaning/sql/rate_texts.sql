-- Every host rate text that reads as a finite percentage.
SELECT text, rate
FROM (
    SELECT text, TRY_CAST(regexp_extract(replace(text, '%', ''),
        '^[\s\v\pZ\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\pZ\x85]*$', 1) AS DOUBLE) / 100 AS rate
    FROM (
        SELECT unnest([host_response_rate, host_acceptance_rate]) AS text FROM listings
        UNION SELECT unnest([host_response_rate, host_acceptance_rate]) FROM listing_updates
    )
)
WHERE isfinite(rate)
