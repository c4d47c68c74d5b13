WITH records AS (
    SELECT *, CASE topic
        WHEN 'order.created' THEN [order_id, user_id, product_id, quantity::TEXT]
        WHEN 'order.status-changed' THEN [order_id, user_id, product_id, quantity::TEXT, status]
        WHEN 'inventory.reserved' THEN [order_id, product_id, quantity::TEXT, success::TEXT]
        WHEN 'user.created' THEN [user_id, email, roles::TEXT, verification_token]
        WHEN 'user.role-changed' THEN [user_id, roles::TEXT] END AS required
    FROM topic_events
)
SELECT topic, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS records,
       count(*) FILTER (list_count(required) = len(required)) AS complete,
       count(DISTINCT required[1]) AS record_keys, max(seq) AS last_seq
FROM records
WHERE required IS NOT NULL
GROUP BY ALL
