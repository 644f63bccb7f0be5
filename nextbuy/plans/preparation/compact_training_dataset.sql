WITH joined AS (
    SELECT p.user_id, p.id, p.created_at, p.brand, p.department, p.category, u.age::DOUBLE AS age,
           coalesce(u.gender, 'NA') AS gender, coalesce(u.country, 'NA') AS country, coalesce(u.city, 'NA') AS city
    FROM purchases p LEFT JOIN users u ON p.user_id = u.id
    QUALIFY count(*) OVER (PARTITION BY p.user_id) > 1
),
-- Each distinct earlier value once, and then the last purchase's.
listed AS (
    SELECT DISTINCT user_id, gender, country, city, age, feature, is_last, value
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, gender, country, city, age ORDER BY created_at DESC, id DESC
        ) = 1 AS is_last
        FROM joined
    ) UNPIVOT (value FOR feature IN (brand, department, category))
),
texts AS (
    SELECT user_id, gender, country, city, age, feature,
           string_split(string_agg(value, ';' ORDER BY is_last, value), ';') AS pieces
    FROM listed GROUP BY user_id, gender, country, city, age, feature
)
SELECT user_id, gender, country, city, age,
       coalesce(max(bag) FILTER (feature = 'brand'), '') AS brand,
       coalesce(max(bag) FILTER (feature = 'department'), '') AS department,
       coalesce(max(bag) FILTER (feature = 'category'), '') AS category,
       (max(pieces[-1]) FILTER (feature = 'brand') IN (SELECT t.brand FROM target_brands t))::INT AS target
FROM (SELECT *, array_to_string(list_sort(list_distinct(pieces[:-2])), ';') AS bag FROM texts)
GROUP BY user_id, gender, country, city, age
