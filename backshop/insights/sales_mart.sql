WITH facts AS (
    SELECT o.user_id, o.quantity, o.status, p.price, coalesce(p.category, '') AS category,
           CAST(make_timestamp(epoch_us(o.created_at)) AS DATE) AS day,
           o.quantity > 0 AND o.status IN ('RESERVED', 'PAID', 'SHIPPED', 'COMPLETED') AS sold,
           o.order_id IN (SELECT order_id FROM reservations WHERE status = 'CONFIRMED') AS confirmed,
           o.user_id IN (SELECT user_id FROM accounts) AS known
    FROM shop_orders o LEFT JOIN products p USING (product_id)
)
SELECT day, category,
       count(*) AS orders,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
       CAST(coalesce(sum(quantity) FILTER (sold), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * CAST(price AS DECIMAL(38, 2))) FILTER (sold), 0) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (sold AND price IS NULL) AS unpriced_orders,
       CAST(coalesce(sum(quantity) FILTER (sold AND confirmed), 0) AS BIGINT) AS confirmed_units,
       count(DISTINCT user_id) FILTER (sold) AS buyers,
       count(DISTINCT user_id) FILTER (sold AND day = first_day) AS new_buyers,
       count(DISTINCT user_id) FILTER (sold AND NOT known) AS unknown_buyers
FROM facts LEFT JOIN (SELECT user_id, min(day) AS first_day FROM facts WHERE sold GROUP BY user_id) USING (user_id)
GROUP BY day, category
