SELECT image_id, length, uploaded_at
FROM image_blobs ANTI JOIN (SELECT unnest(images).image_id AS image_id FROM products) USING (image_id)
