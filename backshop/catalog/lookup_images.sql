SELECT c.seq, c.image_id, b.image_id IS NOT NULL AS found,
       if(found, coalesce(b.content_type, 'image/jpeg'), NULL) AS content_type,
       octet_length(b.content) AS size_bytes, sha256(b.content) AS sha256
FROM service_calls c
LEFT JOIN image_blobs b ON b.image_id = c.image_id
WHERE c.op = 'get_image'
