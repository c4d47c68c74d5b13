WITH valid AS (
    SELECT NULL AS seq, 'stored' AS op, product_id, price, category, visible FROM products
    UNION ALL
    SELECT seq, op, product_id, price, category, if(op = 'create_product', visible, op = 'publish_product')
    FROM service_calls
    WHERE op IN ('publish_product', 'hide_product', 'delete_product')
       OR coalesce(length(name), 0) <= 255 AND coalesce(length(description), 0) <= 2000 AND coalesce(price, 1) > 0
          AND (op = 'patch_product' OR op = 'create_product' AND price IS NOT NULL
               AND regexp_matches(name, '[^\x00-\x20]') AND regexp_matches(category, '[^\x00-\x20]'))
), applied AS (
    SELECT *, op IN ('stored', 'create_product') AS creates FROM valid
    QUALIFY creates != coalesce(
        last_value(CASE WHEN creates THEN true WHEN op = 'delete_product' THEN false END IGNORE NULLS) OVER (
            PARTITION BY product_id ORDER BY seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), false)
), versions AS (
    SELECT product_id, seq AS from_seq, lead(seq) OVER so_far AS to_seq, op != 'delete_product' AS present,
           last_value(if(creates OR op = 'patch_product' AND price IS NOT NULL, [price], NULL) IGNORE NULLS)
               OVER so_far AS prices,
           last_value(if(creates OR op = 'patch_product' AND category IS NOT NULL, [category], NULL) IGNORE NULLS)
               OVER so_far AS categories,
           last_value(if(op != 'patch_product', visible IS TRUE, NULL) IGNORE NULLS) OVER so_far AS shown
    FROM applied
    WINDOW so_far AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
), new_orders AS (
    SELECT order_id, seq, product_id, quantity
    FROM topic_events ANTI JOIN shop_orders USING (order_id)
    WHERE topic = 'order.created' AND quantity > 0
      AND order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT o.*,
       CASE WHEN present IS NULL THEN 'UNKNOWN' WHEN NOT present THEN 'DELETED' WHEN shown THEN 'VISIBLE'
            ELSE 'HIDDEN' END AS listing,
       if(present, categories[1], NULL) AS category, if(present, prices[1], NULL) AS unit_price,
       unit_price::DECIMAL(38, 2) * quantity AS amount
FROM new_orders o LEFT JOIN versions v
    ON v.product_id = o.product_id AND coalesce(from_seq < seq, true) AND coalesce(seq <= to_seq, true)
