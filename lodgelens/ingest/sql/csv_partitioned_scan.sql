SELECT file_name,
    TRY_CAST(fields['listing_id'] AS BIGINT) AS listing_id,
    fields['date'] AS date,
    fields['available'] AS available,
    fields['price'] AS price,
    TRY_CAST(fields['minimum_nights'] AS INT) AS minimum_nights
FROM loaded_records
WHERE kind = 'calendar'
