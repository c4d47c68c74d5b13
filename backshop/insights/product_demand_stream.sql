WITH placed AS (
    SELECT * FROM topic_events
    WHERE topic = 'order.created' AND order_id IS NOT NULL AND user_id IS NOT NULL
      AND product_id IS NOT NULL AND quantity > 0
    QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
)
SELECT product_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS order_count, sum(quantity)::BIGINT AS units, max(quantity) AS largest_order
FROM placed
GROUP BY ALL
