SELECT c.seq, c.order_id,
       CASE WHEN o.order_id IS NOT NULL THEN 'FOUND'
            WHEN c.order_id IN (SELECT order_id FROM shop_orders) THEN 'FORBIDDEN'
            ELSE 'NOT_FOUND' END AS outcome,
       o.user_id, o.product_id, o.quantity, o.status, o.created_at
FROM service_calls c
LEFT JOIN shop_orders o
       ON o.order_id = c.order_id
      AND (o.user_id = c.caller_id OR list_has_any(c.caller_roles, ['ROLE_MANAGER', 'ROLE_ADMIN']))
WHERE c.op = 'get_order'
