WITH complete AS (
    SELECT * FROM topic_events WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
), known AS (
    SELECT order_id, user_id, product_id, quantity, status, NULL AS created_seq FROM shop_orders
    UNION ALL
    SELECT order_id, user_id, product_id, quantity, 'NEW', seq
    FROM complete ANTI JOIN shop_orders USING (order_id)
    WHERE topic = 'order.created' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), results AS (
    SELECT order_id, seq, ts, success FROM complete
    WHERE topic = 'inventory.reserved' AND success IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), cancellations AS (
    SELECT order_id, seq, ts FROM service_calls JOIN known USING (order_id)
    WHERE op = 'cancel_order' AND seq >= coalesce(created_seq, seq)
      AND (caller_id = known.user_id OR list_has_any(caller_roles, ['ROLE_MANAGER', 'ROLE_ADMIN']))
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), answered AS (
    SELECT known.*, r.seq AS result_seq, r.ts AS result_ts, c.seq AS call_seq, c.ts AS call_ts,
           if(status = 'NEW' AND r.seq <= coalesce(c.seq, r.seq), if(success, 'RESERVED', 'CANCELLED'), NULL) AS answer
    FROM known LEFT JOIN results r USING (order_id) LEFT JOIN cancellations c USING (order_id)
)
SELECT order_id, answer AS status, user_id, product_id, quantity, result_seq AS cause_seq, result_ts AS changed_at,
       false AS release_stock
FROM answered WHERE answer IS NOT NULL
UNION ALL
SELECT order_id, 'CANCELLED', user_id, product_id, quantity, call_seq, call_ts, coalesce(answer, status) = 'RESERVED'
FROM answered WHERE call_seq IS NOT NULL AND coalesce(answer, status) IN ('NEW', 'RESERVED')
