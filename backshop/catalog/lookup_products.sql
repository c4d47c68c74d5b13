SELECT c.seq, c.product_id, if(p.product_id IS NULL, 'NOT_FOUND', 'FOUND') AS outcome,
       p.name, p.price, p.category, if(outcome = 'FOUND', coalesce(len(p.images), 0), NULL)::INT AS image_count
FROM service_calls c
LEFT JOIN products p
       ON p.product_id = c.product_id
      AND (p.visible OR list_has_any(c.caller_roles, ['ROLE_MANAGER', 'ROLE_ADMIN']))
WHERE c.op = 'get_product'
