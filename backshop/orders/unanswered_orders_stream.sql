WITH records AS (
    SELECT * FROM topic_events
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND (topic = 'order.created' AND user_id IS NOT NULL OR topic = 'inventory.reserved' AND success IS NOT NULL)
), timings AS (
    SELECT order_id,
           min(ts) FILTER (topic = 'order.created') AS created_at,
           min(ts) FILTER (topic = 'inventory.reserved') AS answered_at
    FROM records
    GROUP BY order_id
)
SELECT *, if(answered_at IS NULL, 'UNANSWERED', 'LATE') AS state
FROM timings
WHERE (SELECT max(ts) FROM records) > created_at + INTERVAL 5 MINUTE
  AND (answered_at IS NULL OR answered_at > created_at + INTERVAL 5 MINUTE)
