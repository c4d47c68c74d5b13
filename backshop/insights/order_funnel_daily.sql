WITH records AS (
    SELECT * FROM topic_events WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
), placed AS (
    SELECT order_id, arg_min(ts, seq) AS created_at
    FROM records WHERE topic = 'order.created' AND user_id IS NOT NULL GROUP BY order_id
), answers AS (
    SELECT order_id, arg_min(ts, seq) AS answered_at, arg_min(success, seq) AS granted
    FROM records WHERE topic = 'inventory.reserved' AND success IS NOT NULL GROUP BY order_id
), followed AS (
    SELECT *,
           floor((epoch_us(answered_at) - epoch_us(least(created_at, answered_at))) * 0.001)::BIGINT AS wait,
           order_id IN (SELECT order_id FROM records
                        WHERE topic = 'order.status-changed' AND user_id IS NOT NULL AND status = 'CANCELLED') AS gone
    FROM placed LEFT JOIN answers USING (order_id)
)
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS created,
       count(*) FILTER (granted) AS reserved, count(*) FILTER (NOT granted) AS refused,
       count(*) FILTER (granted IS NULL) AS unanswered, count(*) FILTER (granted AND gone) AS cancelled_after_reserve,
       list(wait ORDER BY wait)[(count(wait) * 50 + 99) // 100] AS p50_ms,
       list(wait ORDER BY wait)[(count(wait) * 95 + 99) // 100] AS p95_ms
FROM followed
GROUP BY day
