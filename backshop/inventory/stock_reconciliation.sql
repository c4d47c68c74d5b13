WITH held AS (
    SELECT r.product_id, sum(r.quantity) AS units,
           sum(r.quantity) FILTER (coalesce(o.status, 'CANCELLED') = 'CANCELLED') AS leaked
    FROM reservations r
    LEFT JOIN shop_orders o USING (order_id)
    WHERE r.status = 'RESERVED'
    GROUP BY r.product_id
)
SELECT product_id, reserved,
       coalesce(units, 0)::BIGINT AS held_units,
       coalesce(leaked, 0)::BIGINT AS leaked_units,
       reserved - held_units AS drift,
       CASE WHEN reserved IS NULL THEN 'NO_ITEM'
            WHEN drift > 0 THEN 'OVER_RESERVED'
            WHEN drift < 0 THEN 'UNDER_RESERVED'
            WHEN leaked_units > 0 THEN 'LEAK'
            ELSE 'OK' END AS finding
FROM inventory_items FULL JOIN held USING (product_id)
