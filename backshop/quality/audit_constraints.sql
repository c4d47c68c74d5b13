WITH checked AS (
    SELECT 'shop_orders' AS table_name, order_id AS row_key, [
        if(quantity < 1, 'QUANTITY', NULL),
        if(status IN ('NEW', 'RESERVED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED'), NULL, 'STATUS'),
        if(user_id IN (SELECT user_id FROM accounts), NULL, 'USER_REF'),
        if(product_id IN (SELECT product_id FROM products), NULL, 'PRODUCT_REF')] AS rules
    FROM shop_orders
    UNION ALL
    SELECT 'reservations', order_id, [
        if(quantity < 1, 'QUANTITY', NULL),
        if(status IN ('NEW', 'RESERVED', 'CONFIRMED', 'CANCELLED'), NULL, 'STATUS'),
        if(order_id IN (SELECT order_id FROM shop_orders), NULL, 'ORDER_REF'),
        if(product_id IN (SELECT product_id FROM inventory_items), NULL, 'ITEM_REF')]
    FROM reservations
    UNION ALL
    SELECT 'inventory_items', product_id, [
        if(quantity < 0, 'QUANTITY', NULL),
        if(reserved BETWEEN 0 AND quantity, NULL, 'RESERVED'),
        if(product_id IN (SELECT product_id FROM products), NULL, 'PRODUCT_REF')]
    FROM inventory_items
    UNION ALL
    SELECT 'accounts', user_id, [
        if(length(email) > 255, 'LENGTH', NULL),
        if(NOT list_has_all(['ROLE_USER', 'ROLE_MANAGER', 'ROLE_ADMIN'], profile_roles), 'ROLE', NULL)]
    FROM accounts
    UNION ALL
    SELECT 'products', product_id, [
        if(regexp_matches(name, '[^\x00-\x20]') AND regexp_matches(category, '[^\x00-\x20]')
           AND price IS NOT NULL, NULL, 'REQUIRED'),
        if(length(name) > 255 OR length(description) > 2000, 'LENGTH', NULL),
        if(price <= 0, 'PRICE', NULL)]
    FROM products
    UNION ALL
    SELECT DISTINCT 'products', product_id, ['IMAGE_REF']
    FROM (SELECT product_id, unnest(images).image_id AS image_id FROM products)
    ANTI JOIN image_blobs USING (image_id)
)
SELECT table_name, row_key, unnest(list_distinct(rules)) AS rule
FROM checked
