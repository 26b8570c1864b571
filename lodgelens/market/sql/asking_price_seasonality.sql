SELECT date, count(*) AS offers, avg(amount) AS avg_price, median(amount) AS median_price
FROM (SELECT DISTINCT listing_id, date, amount FROM clean_calendar c JOIN price_texts p ON p.text = c.price)
WHERE date IS NOT NULL AND amount > 0 AND listing_id IN (SELECT id FROM clean_listings)
GROUP BY date
