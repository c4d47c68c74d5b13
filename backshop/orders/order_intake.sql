WITH calls AS (
    SELECT *, coalesce(order_id IS NOT NULL AND caller_id IS NOT NULL
                       AND regexp_matches(product_id, '[^\x00-\x20]') AND quantity >= 1, false) AS ok
    FROM service_calls
    WHERE op = 'create_order'
), judged AS (
    SELECT c.seq, c.order_id, c.ts,
           CASE WHEN NOT c.ok THEN 'INVALID'
                WHEN c.order_id IN (SELECT order_id FROM shop_orders)
                  OR c.seq > min(c.seq) FILTER (c.ok) OVER (PARTITION BY c.order_id) THEN 'DUPLICATE'
                WHEN c.check_unavailable THEN 'ADMITTED_UNCHECKED'
                WHEN i.quantity::BIGINT - i.reserved >= c.quantity THEN 'ADMITTED'
                ELSE 'OUT_OF_STOCK' END AS outcome
    FROM calls c LEFT JOIN inventory_items i USING (product_id)
)
SELECT seq, order_id, outcome,
       if(outcome LIKE 'ADMITTED%', 'NEW', NULL) AS status,
       if(outcome LIKE 'ADMITTED%', ts, NULL) AS created_at
FROM judged
