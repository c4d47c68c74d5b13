SELECT * FROM shop_orders ORDER BY created_at DESC, order_id LIMIT 20
