SELECT listing_id, room_type, price, 'low' AS side, fence_low AS fence FROM fenced_prices WHERE price < fence_low
UNION ALL SELECT listing_id, room_type, price, 'high', fence_high FROM fenced_prices WHERE price > fence_high
