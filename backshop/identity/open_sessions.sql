WITH attempts AS (
    SELECT c.seq, c.ts, c.new_token, a.user_id, a.roles,
           CASE WHEN a.user_id IS NULL THEN 'BAD_CREDENTIALS'
                WHEN NOT a.enabled THEN 'DISABLED'
                WHEN c.password_ok IS NOT TRUE THEN 'BAD_CREDENTIALS'
                WHEN NOT a.email_verified THEN 'UNVERIFIED'
                ELSE 'OK' END AS outcome
    FROM service_calls c LEFT JOIN accounts a USING (email)
    WHERE c.op = 'login'
), sessions AS (
    SELECT seq, user_id, coalesce(array_to_string(list_sort(list_distinct(roles)), ','), '') AS roles,
           sha256(new_token) AS token_hash,
           ts + INTERVAL 15 MINUTE AS access_expires_at, ts + INTERVAL 168 HOUR AS refresh_expires_at
    FROM attempts
    WHERE outcome = 'OK'
)
SELECT seq, outcome, s.* EXCLUDE (seq)
FROM attempts LEFT JOIN sessions s USING (seq)
