WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, order_id) - 1 AS place
    FROM shop_orders
)
SELECT order_id, user_id, status, created_at, place // 20 AS page, (place % 20)::INT AS position,
       count(*) OVER (PARTITION BY user_id) AS total_orders
FROM placed
