SELECT product_id, name, price, category,
       coalesce(array_to_string(['/api/v1/products/images/' || i.image_id FOR i IN images], ','), '') AS image_urls,
       '/api/v1/products/images/'
           || [i.image_id FOR i IN images IF i.is_primary AND i.image_id IS NOT NULL][1] AS primary_url
FROM products
WHERE visible
