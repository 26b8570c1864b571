SELECT id, l.price AS raw_price, amount AS price
FROM listings l
LEFT JOIN price_texts p ON p.text = l.price
