WITH callers AS (
    SELECT DISTINCT request_id, user_id,
           regexp_extract_all(roles_header, '[^,\x00-\x20]([^,]*[^,\x00-\x20])?') AS items,
           coalesce(user_id IS NOT NULL AND regexp_matches(roles_header, '[^\x00-\x20]'), false) AS authenticated
    FROM gateway_requests
)
SELECT request_id, authenticated, if(authenticated, user_id, NULL) AS principal,
       if(authenticated, coalesce(array_to_string(items, ','), ''), NULL) AS roles,
       authenticated AND list_has_any(items, ['ROLE_MANAGER', 'ROLE_ADMIN']) AS privileged
FROM callers
