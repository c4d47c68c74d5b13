SELECT product_id, quantity, reserved, quantity::BIGINT - reserved AS available
FROM inventory_items
