WITH placed AS (
    SELECT *, status IN ('RESERVED', 'PAID', 'SHIPPED', 'COMPLETED') AS live FROM shop_orders
)
SELECT order_id,
       CASE WHEN o.status IS NULL THEN 'ORPHAN_RESERVATION'
            WHEN live AND r.status IS NULL THEN 'MISSING_RESERVATION'
            WHEN o.product_id != r.product_id OR o.quantity != r.quantity THEN 'DIFFERENT_CONTENT'
            WHEN o.status = 'CANCELLED' AND r.status IN ('RESERVED', 'CONFIRMED') THEN 'LEAKED_STOCK'
            WHEN live AND r.status = 'CANCELLED' THEN 'LOST_STOCK'
            WHEN o.status = 'NEW' AND r.status = 'RESERVED' THEN 'RESULT_NOT_APPLIED' END AS problem,
       o.status AS order_status, r.status AS reservation_status
FROM placed o FULL JOIN reservations r USING (order_id)
WHERE problem IS NOT NULL
