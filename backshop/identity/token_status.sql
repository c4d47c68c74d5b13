WITH tokens AS (
    SELECT 'REFRESH' AS kind, t.token_hash, user_id, t.expires_at, t.revoked AS spent
    FROM (SELECT user_id, unnest(refresh_tokens) AS t FROM accounts)
    UNION ALL
    SELECT 'VERIFICATION', sha256(verification.token), user_id, verification.expires_at,
           verification.confirmed_at IS NOT NULL
    FROM accounts
    WHERE verification IS NOT NULL
)
SELECT kind, token_hash, user_id, TIMESTAMPTZ '2025-03-03 00:00:00+00' > expires_at AS expired, spent,
       NOT (expired OR spent) AS usable
FROM tokens
