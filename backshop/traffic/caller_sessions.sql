WITH requests AS (
    SELECT DISTINCT request_id, ts,
           if(regexp_matches(user_id, '[^\x00-\x20]'), 'user:' || user_id, 'ip:' || coalesce(ip, 'unknown')) AS caller,
           method = 'GET' AND starts_with(path || '/', '/api/v1/products/') AS reads,
           method = 'POST' AND path = '/api/v1/orders' AS posts
    FROM gateway_requests
), gaps AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY caller ORDER BY ts) + INTERVAL 30 MINUTE AS starts FROM requests
)
SELECT caller, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (reads) AS catalog_reads, count(*) FILTER (posts) AS order_posts,
       coalesce(max(ts) FILTER (posts) > min(ts) FILTER (reads), false) AS converted
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY caller ORDER BY ts) AS visit FROM gaps)
GROUP BY caller, visit
