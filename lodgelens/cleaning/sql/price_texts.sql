-- Every price text in the inputs that reads as a finite amount.
SELECT text, amount
FROM (
    SELECT text, TRY_CAST(regexp_extract(regexp_replace(text, '[$,]', '', 'g'),
        '^[\s\v\pZ\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\pZ\x85]*$', 1) AS DOUBLE) AS amount
    FROM (
        SELECT price AS text FROM listings
        UNION SELECT price FROM calendar_days
        UNION SELECT price FROM listing_updates
    )
)
WHERE isfinite(amount)
