WITH registered AS (
    SELECT * FROM service_calls ANTI JOIN accounts USING (email)
    WHERE op = 'register' AND user_id IS NOT NULL AND new_token IS NOT NULL AND password_length BETWEEN 8 AND 128
      AND regexp_full_match(email, '[^@\x00-\x20]+@[^@\x00-\x20]+')
    QUALIFY seq = min(seq) OVER (PARTITION BY email)
), verified AS (
    SELECT r.email, r.user_id, r.seq, r.ts AS registered_at,
           min(v.seq) AS verified_seq, arg_min(v.ts, v.seq) AS verified_at
    FROM registered r
    LEFT JOIN service_calls v
           ON v.op = 'verify_email' AND v.token = r.new_token AND v.seq > r.seq AND v.ts <= r.ts + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT u.email, u.user_id, registered_at, verified_at,
       arg_min(l.ts, l.seq) FILTER (l.seq > verified_seq) AS first_login_at,
       count(l.seq) FILTER (verified_seq IS NULL OR l.seq < verified_seq) AS blocked_logins,
       CASE WHEN first_login_at IS NOT NULL THEN 'ACTIVE'
            WHEN verified_at IS NOT NULL THEN 'VERIFIED'
            ELSE 'REGISTERED' END AS stage
FROM verified u
LEFT JOIN service_calls l ON l.op = 'login' AND l.email = u.email AND l.password_ok AND l.seq > u.seq
GROUP BY u.email, u.user_id, registered_at, verified_at
