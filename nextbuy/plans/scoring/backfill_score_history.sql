WITH lines AS (SELECT DISTINCT * FROM purchases),
histories AS (
    SELECT p.id, p.user_id, p.created_at, p.brand, count(*) AS n_history,
           string_split(string_agg(DISTINCT h.brand, ';'), ';') AS brands,
           string_split(string_agg(DISTINCT h.department, ';'), ';') AS departments,
           string_split(string_agg(DISTINCT h.category, ';'), ';') AS categories
    FROM lines p JOIN lines h ON h.user_id = p.user_id AND h.created_at < p.created_at AND h.loaded_at < p.created_at
    GROUP BY p.id, p.user_id, p.created_at, p.brand
),
reached AS (
    SELECT id, gender, country, city, age, tree_no,
           sum(CASE WHEN CASE feature
               WHEN 'age' THEN age > border
               WHEN 'gender' THEN coalesce(gender, 'NA') = token
               WHEN 'country' THEN coalesce(country, 'NA') = token
               WHEN 'city' THEN coalesce(city, 'NA') = token
               WHEN 'brand' THEN list_contains(brands, token)
               WHEN 'department' THEN list_contains(departments, token)
               WHEN 'category' THEN list_contains(categories, token)
           END THEN bit ELSE 0 END)::INT AS leaf
    FROM histories
    LEFT JOIN (SELECT DISTINCT id AS user_id, gender, country, city, age FROM users) USING (user_id)
    JOIN tree_tests ON true
    GROUP BY id, gender, country, city, age, tree_no
),
margins AS (
    SELECT id, max(margin) AS margin
    FROM (
        SELECT id, sum(leaves[1 + leaf]) AS margin
        FROM reached JOIN saved_trees USING (tree_no) GROUP BY id, gender, country, city, age
    )
    GROUP BY id
)
SELECT id AS item_id, user_id, created_at AS purchased_at, n_history, margin, 1 / (1 + exp(-margin)) AS score,
       (string_split(brand, ';')[-1] IN (SELECT t.brand FROM target_brands t))::INT AS target
FROM histories JOIN margins USING (id)
