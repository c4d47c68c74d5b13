WITH records AS (
    SELECT 'order.created' AS topic, * REPLACE (NULL::VARCHAR AS status), epoch_us(created_at) AS micros
    FROM shop_orders
    UNION ALL
    SELECT 'order.status-changed', *, epoch_us(updated_at)
    FROM shop_orders
    WHERE status IN ('RESERVED', 'CANCELLED')
)
SELECT topic, order_id AS record_key, user_id, product_id, quantity, status,
       floor(micros * 0.001)::BIGINT AS event_millis
FROM records
