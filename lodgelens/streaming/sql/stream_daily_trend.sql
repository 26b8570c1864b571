SELECT date, count(*) AS nights, avg(price) AS avg_price, avg(occupied) AS occupancy_rate
FROM fact_calendar
GROUP BY date
