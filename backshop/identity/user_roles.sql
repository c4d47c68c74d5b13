WITH sets AS (
    SELECT user_id, email, list_sort(list_distinct(profile_roles)) AS p, list_sort(list_distinct(roles)) AS a
    FROM accounts
    WHERE profile_roles IS NOT NULL
)
SELECT user_id, email,
       coalesce(array_to_string(p, ','), '') AS profile_roles,
       coalesce(array_to_string(a, ','), '') AS account_roles,
       coalesce(array_to_string([r FOR r IN p IF NOT list_contains(a, r)], ','), '') AS only_in_profile,
       coalesce(array_to_string([r FOR r IN a IF NOT list_contains(p, r)], ','), '') AS only_in_account,
       p = a AS in_sync
FROM sets
