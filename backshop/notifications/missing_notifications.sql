WITH due AS (
    SELECT user_id AS reference_id, 'USER_CREATED' AS type, user_id FROM accounts
    UNION ALL
    SELECT order_id, 'ORDER_CREATED', user_id FROM shop_orders
    UNION ALL
    SELECT order_id, 'ORDER_RESERVED', user_id FROM shop_orders
    WHERE status IN ('RESERVED', 'PAID', 'SHIPPED', 'COMPLETED')
    UNION ALL
    SELECT order_id, 'ORDER_CANCELLED', user_id FROM shop_orders WHERE status = 'CANCELLED'
)
SELECT reference_id, type, user_id, email, if(status IS NULL, 'NEVER_ATTEMPTED', 'FAILED') AS gap, failure_reason
FROM due
LEFT JOIN notifications USING (reference_id, type)
LEFT JOIN accounts USING (user_id)
WHERE status IS DISTINCT FROM 'SENT'
