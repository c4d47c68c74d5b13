WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, order_id) - 1 AS place, count(*) OVER () AS n
    FROM shop_orders
)
SELECT place // 20 AS page, string_agg(order_id, ',' ORDER BY place) AS order_ids,
       max(created_at) AS newest_at, min(created_at) AS oldest_at,
       n AS total_elements, (n + 19) // 20 AS total_pages, max(place) = n - 1 AS is_last
FROM placed
GROUP BY page, n
