SELECT update_id, id AS listing_id, scraped_at::DATE AS change_date,
    lag(amount) OVER (PARTITION BY id ORDER BY scraped_at, update_id) AS old_price,
    amount AS new_price, new_price / old_price AS price_ratio
FROM (SELECT DISTINCT update_id, id, scraped_at, amount FROM listing_updates JOIN price_texts p ON p.text = price)
WHERE amount > 0
QUALIFY old_price <> new_price
