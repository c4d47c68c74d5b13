WITH parts AS (
    SELECT DISTINCT request_id, method,
           regexp_extract(path, '^/api/v1/(auth|products|users|inventory|orders|notifications)(/|$)', 1) AS area,
           regexp_extract(path, '^/openapi/(auth|user|product|inventory|order)-service$', 1) AS documented
    FROM gateway_requests
)
SELECT request_id,
       CASE WHEN area = 'auth' OR area = 'products' AND method = 'GET' THEN area || '-public'
            WHEN area != '' THEN area || '-secured'
            WHEN documented != '' THEN 'openapi-' || documented END AS route,
       nullif(rtrim(area, 's') || documented, '') || '-service' AS service,
       coalesce(route LIKE '%-secured', false) AS needs_token,
       area != '' AS rate_limited
FROM parts
