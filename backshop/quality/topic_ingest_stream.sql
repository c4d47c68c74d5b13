WITH records AS (
    SELECT *, CASE topic
        WHEN 'order.created' THEN [order_id, user_id, product_id, quantity::TEXT]
        WHEN 'order.status-changed' THEN [order_id, user_id, product_id, quantity::TEXT, status]
        WHEN 'inventory.reserved' THEN [order_id, product_id, quantity::TEXT, success::TEXT]
        WHEN 'user.created' THEN [user_id, email, roles::TEXT, verification_token]
        WHEN 'user.role-changed' THEN [user_id, roles::TEXT] END AS required
    FROM topic_events
)
SELECT topic, (ts AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN required IS NULL THEN 'UNKNOWN_TOPIC'
            WHEN list_count(required) = 0 THEN 'UNDECODABLE'
            WHEN list_count(required) < len(required) THEN 'MISSING_FIELD'
            WHEN topic NOT LIKE 'user.%' AND quantity < 1 THEN 'BAD_QUANTITY'
            ELSE 'ACCEPTED' END AS verdict,
       count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM records
GROUP BY ALL
