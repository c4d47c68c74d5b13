WITH used AS (
    SELECT * FROM topic_events
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
      AND order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND (topic = 'order.created' AND user_id IS NOT NULL
           OR topic = 'inventory.reserved' AND success IS NOT NULL
           OR topic = 'order.status-changed' AND user_id IS NOT NULL AND status IS NOT NULL)
),
results AS (SELECT * FROM used WHERE topic = 'inventory.reserved'),
changes AS (SELECT * FROM used WHERE topic = 'order.status-changed'),
findings AS (
    SELECT order_id, 'NO_CREATION' AS finding FROM used
    WHERE order_id NOT IN (SELECT order_id FROM used WHERE topic = 'order.created')
    UNION
    SELECT order_id, 'CONTENT_DIFFERS' FROM used GROUP BY order_id HAVING count(DISTINCT (product_id, quantity)) > 1
    UNION
    SELECT order_id, 'SUCCESS_WITHDRAWN' FROM results a JOIN results b USING (order_id)
    WHERE a.success AND NOT b.success AND b.ts > a.ts
    UNION
    SELECT order_id, 'UNANNOUNCED' FROM results
    WHERE order_id NOT IN (SELECT order_id FROM changes WHERE status IN ('RESERVED', 'CANCELLED'))
    UNION
    SELECT order_id, 'UNBACKED_RESERVATION' FROM changes
    WHERE status = 'RESERVED' AND order_id NOT IN (SELECT order_id FROM results WHERE success)
    UNION
    SELECT order_id, 'REVIVED' FROM changes a JOIN changes b USING (order_id)
    WHERE a.status = 'CANCELLED' AND b.status != 'CANCELLED' AND b.ts > a.ts
)
SELECT order_id, finding, min(ts) AS first_at, max(ts) AS last_at
FROM findings JOIN used USING (order_id)
GROUP BY order_id, finding
