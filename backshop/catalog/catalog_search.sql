WITH searches AS (
    SELECT * REPLACE (coalesce(page, 0)::BIGINT AS page, coalesce(page_size, 20)::BIGINT AS page_size)
    FROM service_calls
    WHERE op = 'search_products' AND coalesce(page, 0) >= 0 AND coalesce(page_size, 20) >= 1
), matches AS (
    SELECT s.seq, list(p.product_id ORDER BY p.product_id) AS ids
    FROM searches s
    JOIN products p
      ON (p.visible OR list_has_any(s.caller_roles, ['ROLE_MANAGER', 'ROLE_ADMIN']))
     AND (regexp_matches(s.category, '[^\x00-\x20]') IS NOT TRUE OR p.category = s.category)
     AND (s.min_price IS NULL OR p.price >= s.min_price)
     AND (s.max_price IS NULL OR p.price <= s.max_price)
     AND (regexp_matches(s.phrase, '[^\x00-\x20]') IS NOT TRUE
          OR contains(lower(p.name), lower(s.phrase)) OR contains(lower(p.description), lower(s.phrase)))
    GROUP BY s.seq
)
SELECT seq, coalesce(len(ids), 0) AS total_elements,
       (total_elements + page_size - 1) // page_size AS total_pages,
       page + 1 >= total_pages AS is_last,
       coalesce(array_to_string(ids[page * page_size + 1 : (page + 1) * page_size], ','), '') AS product_ids
FROM searches LEFT JOIN matches USING (seq)
