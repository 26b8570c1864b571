SELECT listing_id,
    count(*) AS calendar_rows,
    count(*) - count(day) AS null_dates,
    count(*) FILTER (coalesce(available, '') NOT IN ('t', 'f')) AS unknown_flags,
    count(DISTINCT day) AS distinct_dates,
    min(day) AS first_date,
    max(day) AS last_date,
    coalesce(last_date - first_date + 1 - distinct_dates, 0) AS missing_dates,
    count(DISTINCT day) FILTER (copies > 1) AS repeated_dates,
    count(DISTINCT day) FILTER (any_free AND NOT all_free) AS conflicting_dates
FROM (
    SELECT listing_id, d.day, available,
        count(*) OVER night AS copies,
        bool_or(available IS NOT DISTINCT FROM 't') OVER night AS any_free,
        bool_and(available IS NOT DISTINCT FROM 't') OVER night AS all_free
    FROM calendar_days
    LEFT JOIN date_texts d ON d.text = date
    WINDOW night AS (PARTITION BY listing_id, d.day)
)
GROUP BY listing_id
