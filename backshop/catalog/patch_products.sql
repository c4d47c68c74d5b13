SELECT p.product_id,
       coalesce(arg_max(c.name, seq), p.name) AS name,
       coalesce(arg_max(c.description, seq), p.description) AS description,
       coalesce(arg_max(c.price, seq), p.price) AS price,
       coalesce(arg_max(c.category, seq), p.category) AS category,
       p.visible, count(*) AS patches, arg_max(ts, seq) AS updated_at
FROM products p JOIN service_calls c USING (product_id)
WHERE op = 'patch_product'
  AND (length(c.name) > 255 OR length(c.description) > 2000 OR c.price <= 0) IS NOT TRUE
GROUP BY p.product_id, p.name, p.description, p.price, p.category, p.visible
