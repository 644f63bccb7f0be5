WITH joined AS (
    SELECT p.user_id, p.id, p.created_at, p.brand, p.department, p.category, u.age::DOUBLE AS age,
           coalesce(u.gender, 'NA') AS gender, coalesce(u.country, 'NA') AS country, coalesce(u.city, 'NA') AS city
    FROM purchases p LEFT JOIN users u ON p.user_id = u.id
    QUALIFY count(*) OVER (PARTITION BY p.user_id) > 1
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
