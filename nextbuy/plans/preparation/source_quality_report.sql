SELECT 'item_null_user' AS check_name, count(*) AS n_found FROM order_items WHERE user_id IS NULL
UNION ALL SELECT 'item_null_product', count(*) FROM order_items WHERE product_id IS NULL
UNION ALL SELECT 'item_null_status', count(*) FROM order_items WHERE status IS NULL
UNION ALL SELECT 'item_null_time', count(*) FROM order_items WHERE created_at IS NULL
UNION ALL SELECT 'item_unknown_user', count(user_id) FROM order_items WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'item_unknown_product', count(product_id) FROM order_items
    WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'item_before_signup', count(*) FROM order_items i
    WHERE created_at < (SELECT min(u.created_at) FROM users u WHERE u.id = i.user_id)
UNION ALL SELECT 'item_late', count(*) FROM order_items WHERE loaded_at > created_at + INTERVAL 24 HOUR
UNION ALL SELECT 'item_repeated', count(*) - count(DISTINCT id) FROM order_items
UNION ALL SELECT 'user_repeated', count(*) - count(DISTINCT id) FROM users
UNION ALL SELECT 'user_conflicting', count(*)
    FROM (SELECT id FROM (SELECT DISTINCT id, gender, country, city, age FROM users) GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'user_null_age', count(*) FROM users WHERE age IS NULL
UNION ALL SELECT 'product_separator', count(*) FROM products
    WHERE contains(brand, ';') OR contains(department, ';') OR contains(category, ';')
UNION ALL SELECT 'target_unstocked', count(*) FROM target_brands t
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.brand = t.brand)
