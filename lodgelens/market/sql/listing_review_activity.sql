SELECT listing_id, occupancy_rate, count(r.listing_id) AS review_count,
    min(day) AS first_review, max(day) AS last_review,
    count(*) FILTER (latest - day < 365) AS recent_reviews
FROM (SELECT DISTINCT listing_id, occupancy_rate FROM enrich_listings) l
LEFT JOIN (
    SELECT listing_id, d.day, max(d.day) OVER () AS latest FROM reviews LEFT JOIN date_texts d ON d.text = date
) r USING (listing_id)
GROUP BY ALL
