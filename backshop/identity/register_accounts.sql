WITH calls AS (
    SELECT *, coalesce(user_id IS NOT NULL AND new_token IS NOT NULL AND password_length BETWEEN 8 AND 128
                       AND regexp_full_match(email, '[^@\x00-\x20]+@[^@\x00-\x20]+'), false) AS ok
    FROM service_calls
    WHERE op = 'register'
), winners AS (
    SELECT seq, user_id, 'ROLE_USER' AS roles, new_token, ts + INTERVAL 24 HOUR AS token_expires_at
    FROM calls ANTI JOIN accounts USING (email)
    WHERE ok
    QUALIFY seq = min(seq) OVER (PARTITION BY email)
)
SELECT seq, c.email,
       CASE WHEN NOT ok THEN 'INVALID' WHEN w.user_id IS NULL THEN 'EMAIL_TAKEN' ELSE 'REGISTERED' END AS outcome,
       w.user_id, w.roles, w.new_token AS verification_token, w.token_expires_at
FROM calls c LEFT JOIN winners w USING (seq)
