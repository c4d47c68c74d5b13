WITH news AS (
    SELECT user_id, arg_max(roles, seq) AS latest, count(*) AS applied, max(seq) AS last_seq
    FROM topic_events
    WHERE topic = 'user.role-changed' AND roles IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, coalesce(array_to_string(list_sort(list_distinct(coalesce(latest, roles))), ','), '') AS roles,
       coalesce(applied, 0) AS records, last_seq
FROM accounts LEFT JOIN news USING (user_id)
