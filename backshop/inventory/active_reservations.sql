SELECT order_id, product_id, quantity, created_at, updated_at
FROM reservations
WHERE status = 'RESERVED'
