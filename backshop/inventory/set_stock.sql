WITH calls AS (
    SELECT c.product_id, c.seq, c.ts, c.quantity,
           coalesce(c.quantity >= greatest(0, coalesce(i.reserved, 0)), false) AS ok
    FROM service_calls c
    LEFT JOIN inventory_items i ON i.product_id = c.product_id
    WHERE c.op = 'set_stock' AND c.product_id IS NOT NULL
), counts AS (
    SELECT product_id,
           count(*) FILTER (ok) AS accepted,
           count(*) FILTER (NOT ok) AS refused,
           arg_max(quantity, seq) FILTER (ok) AS counted,
           arg_min(ts, seq) FILTER (ok) AS first_ts,
           arg_max(ts, seq) FILTER (ok) AS last_ts
    FROM calls
    GROUP BY product_id
)
SELECT product_id, coalesce(counted, quantity) AS quantity, reserved,
       version + coalesce(c.accepted, 0) AS version, created_at, coalesce(last_ts, updated_at) AS updated_at,
       coalesce(c.accepted, 0) AS accepted, coalesce(c.refused, 0) AS refused
FROM inventory_items LEFT JOIN counts c USING (product_id)
UNION ALL
SELECT product_id, counted, 0, accepted - 1, first_ts, last_ts, accepted, refused
FROM counts ANTI JOIN inventory_items USING (product_id)
WHERE accepted > 0
