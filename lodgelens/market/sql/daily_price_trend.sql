SELECT date, avg(price) AS avg_price FROM fact_calendar GROUP BY date ORDER BY date NULLS LAST
