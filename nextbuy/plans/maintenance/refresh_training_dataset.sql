WITH joined AS (
    SELECT i.user_id, i.id, i.created_at, u.age::DOUBLE AS age,
           coalesce(u.gender, 'NA') AS gender, coalesce(u.country, 'NA') AS country, coalesce(u.city, 'NA') AS city,
           coalesce(p.brand, 'NA') AS brand, coalesce(p.department, 'NA') AS department,
           coalesce(p.category, 'NA') AS category
    FROM merged_lines i LEFT JOIN users u ON i.user_id = u.id LEFT JOIN products p ON i.product_id = p.id
    WHERE i.user_id IS NOT NULL AND i.created_at IS NOT NULL AND i.status <> 'Cancelled'
    QUALIFY count(*) OVER (PARTITION BY i.user_id) > 1
),
pieces AS (
    SELECT user_id, gender, country, city, age,
           string_split(string_agg(brand, ';' ORDER BY created_at, id), ';') AS brands,
           string_split(string_agg(department, ';' ORDER BY created_at, id), ';') AS departments,
           string_split(string_agg(category, ';' ORDER BY created_at, id), ';') AS categories
    FROM joined GROUP BY user_id, gender, country, city, age
)
SELECT user_id, gender, country, city, age,
       coalesce(array_to_string(brands[:-2], ';'), '') AS brand,
       coalesce(array_to_string(departments[:-2], ';'), '') AS department,
       coalesce(array_to_string(categories[:-2], ';'), '') AS category,
       (brands[-1] IN (SELECT brand FROM target_brands))::INT AS target
FROM pieces
