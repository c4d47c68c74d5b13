WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recipient_email ORDER BY sent_at DESC, reference_id, type) AS place
    FROM notifications
)
SELECT recipient_email, count(*) AS attempts,
       count(*) FILTER (status = 'SENT') AS sent, count(*) FILTER (status = 'FAILED') AS failed,
       min(sent_at) AS first_at, max(sent_at) AS last_at,
       arg_min(reference_id, place) AS last_reference_id, arg_min(type, place) AS last_type,
       arg_min(status, place) AS last_status,
       first(failure_reason ORDER BY place) FILTER (status = 'FAILED') AS last_failure_reason
FROM ranked
GROUP BY recipient_email
