WITH answers AS (
    SELECT * FROM topic_events
    WHERE topic = 'inventory.reserved' AND order_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity > 0 AND success IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
), losses AS (
    SELECT product_id, category, count(*) FILTER (NOT success) AS refused_orders,
           (sum(quantity) FILTER (NOT success))::BIGINT AS refused_units,
           coalesce(sum(quantity) FILTER (success), 0)::BIGINT AS reserved_units,
           min(ts) FILTER (NOT success) AS first_refused_at,
           refused_units * price::DECIMAL(38, 2) AS lost_revenue
    FROM answers LEFT JOIN products USING (product_id)
    GROUP BY product_id, category, price
    HAVING refused_orders > 0
)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY lost_revenue DESC NULLS LAST, product_id) AS category_rank
FROM losses
