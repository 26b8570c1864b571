SELECT id, price FROM parsed_prices WHERE price > 0
