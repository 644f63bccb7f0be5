SELECT user_id, (position - 1) // 100 + 1 AS segment,
       count(*) AS n_purchases, min(created_at) AS first_at, max(created_at) AS last_at,
       string_agg(brand, ';' ORDER BY position) AS brand,
       string_agg(department, ';' ORDER BY position) AS department,
       string_agg(category, ';' ORDER BY position) AS category
FROM numbered_purchases
GROUP BY user_id, segment
