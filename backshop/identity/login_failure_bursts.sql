WITH logins AS (
    SELECT email, ts, password_ok FROM service_calls WHERE op = 'login' AND regexp_matches(email, '[^\x00-\x20]')
), failures AS (
    SELECT email, ts, ts > lag(ts) OVER (PARTITION BY email ORDER BY ts) + INTERVAL 5 MINUTE AS starts
    FROM logins
    WHERE password_ok IS NOT TRUE
), bursts AS (
    SELECT email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY email ORDER BY ts) AS burst FROM failures)
    GROUP BY email, burst
    HAVING count(*) >= 5
)
SELECT b.*, a.user_id,
       EXISTS (SELECT 1 FROM logins l
               WHERE l.email = b.email AND l.password_ok
                 AND l.ts BETWEEN b.started_at AND b.ended_at + INTERVAL 5 MINUTE) AS guessed
FROM bursts b LEFT JOIN accounts a USING (email)
