SELECT user_id, count(*) AS n_purchases, min(created_at) AS first_at, max(created_at) AS last_at,
       string_agg(brand, ';' ORDER BY created_at, id) AS brand,
       string_agg(department, ';' ORDER BY created_at, id) AS department,
       string_agg(category, ';' ORDER BY created_at, id) AS category
FROM purchases
GROUP BY user_id
