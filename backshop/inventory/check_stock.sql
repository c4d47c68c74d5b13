SELECT c.seq, c.product_id,
       coalesce(i.quantity::BIGINT - i.reserved >= c.quantity, false) AS available,
       coalesce(i.quantity::BIGINT - i.reserved, 0) AS in_stock
FROM service_calls c
LEFT JOIN inventory_items i ON i.product_id = c.product_id
WHERE c.op = 'check_stock'
