WITH users AS (
    SELECT a.user_id, a.created_at, a.email_verified, count(o.order_id) AS placed,
           bool_or(o.created_at <= a.created_at + INTERVAL 720 HOUR) AS quick,
           count(DISTINCT (o.created_at AT TIME ZONE 'UTC')::DATE) AS order_days
    FROM accounts a
    LEFT JOIN shop_orders o ON o.user_id = a.user_id AND o.status != 'CANCELLED' AND o.created_at >= a.created_at
    GROUP BY ALL
)
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort_month, count(*) AS signups,
       count(*) FILTER (email_verified) AS verified, count(*) FILTER (placed > 0) AS buyers,
       count(*) FILTER (quick) AS buyers_in_30_days, count(*) FILTER (order_days > 1) AS repeat_buyers,
       sum(placed)::BIGINT AS order_count
FROM users
GROUP BY cohort_month
