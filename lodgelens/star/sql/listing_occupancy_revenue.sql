-- The rate is rounded in integers, so that exact halves go up.
SELECT listing_id, count(*) AS total_days, sum(occupied)::BIGINT AS occupied_days,
    ((occupied_days * 20000 + total_days) // (2 * total_days)) / 10000 AS occupancy_rate,
    round(sum(occupied * price), 2) AS estimated_revenue
FROM fact_calendar
GROUP BY listing_id
