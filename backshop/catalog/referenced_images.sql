SELECT image_id, count(DISTINCT product_id) AS product_count,
       image_id IN (SELECT image_id FROM image_blobs) AS stored
FROM (SELECT product_id, unnest(images).image_id AS image_id FROM products)
WHERE image_id IS NOT NULL
GROUP BY image_id
