SELECT 'user.created' AS topic, user_id AS record_key, email, 'ROLE_USER' AS roles,
       floor(epoch_us(created_at) * 0.001)::BIGINT AS event_millis
FROM accounts
WHERE verification IS NOT NULL
UNION ALL
SELECT 'user.role-changed', user_id, NULL, coalesce(array_to_string(list_sort(list_distinct(roles)), ','), ''),
       floor(epoch_us(updated_at) * 0.001)::BIGINT
FROM accounts
WHERE list_distinct(roles) != ['ROLE_USER']
