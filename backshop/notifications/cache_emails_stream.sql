SELECT user_id, email, ts AS cached_at, seq AS last_seq
FROM topic_events
WHERE topic = 'user.created' AND user_id IS NOT NULL AND email IS NOT NULL
  AND roles IS NOT NULL AND verification_token IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
