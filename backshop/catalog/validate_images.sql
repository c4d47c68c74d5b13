SELECT image_id,
       CASE WHEN length <= 0 THEN 'EMPTY'
            WHEN length > 5242880 THEN 'TOO_LARGE'
            WHEN content_type IN ('image/jpeg', 'image/png', 'image/webp') THEN 'VALID'
            ELSE 'BAD_TYPE' END AS verdict
FROM image_blobs
