WITH due AS (
    SELECT seq, if(topic LIKE 'user.%', user_id, order_id) AS reference_id,
           CASE topic WHEN 'user.created' THEN 'USER_CREATED' WHEN 'user.role-changed' THEN 'ROLE_CHANGED'
                      WHEN 'order.created' THEN 'ORDER_CREATED' ELSE 'ORDER_' || status END AS type,
           last_value(if(topic = 'user.created', email, NULL) IGNORE NULLS)
               OVER (PARTITION BY user_id ORDER BY seq) AS address
    FROM topic_events
    WHERE user_id IS NOT NULL AND CASE
        WHEN topic = 'user.created' THEN email IS NOT NULL AND roles IS NOT NULL AND verification_token IS NOT NULL
        WHEN topic = 'user.role-changed' THEN roles IS NOT NULL
        WHEN topic = 'order.created' OR topic = 'order.status-changed' AND status IN ('RESERVED', 'CANCELLED')
            THEN order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL END
), attempts AS (
    SELECT reference_id, type, min(seq) AS seq, arg_min(address, seq) AS recipient_email
    FROM due ANTI JOIN notifications USING (reference_id, type)
    WHERE address IS NOT NULL
    GROUP BY ALL
), reports AS (
    SELECT reference_id, mail_type AS type, error, seq AS report_seq, ts AS reported_at
    FROM service_calls
    WHERE op = 'mail_result'
    QUALIFY row_number() OVER (PARTITION BY reference_id, mail_type ORDER BY seq) = 1
)
SELECT attempts.*, if(error IS NULL, 'SENT', 'FAILED') AS status, error AS failure_reason, report_seq, reported_at
FROM attempts LEFT JOIN reports USING (reference_id, type)
