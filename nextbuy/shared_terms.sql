WITH
-- Order lines that count as purchases, repeats included, with their product.
purchases AS (
    SELECT *, coalesce(brand IN (SELECT brand FROM target_brands), false)::INT AS is_target
    FROM (
        SELECT i.id, i.order_id, i.user_id, i.created_at, i.loaded_at, p.retail_price,
               coalesce(p.brand, 'NA') AS brand,
               coalesce(p.department, 'NA') AS department,
               coalesce(p.category, 'NA') AS category
        FROM order_items i LEFT JOIN products p ON i.product_id = p.id
        WHERE i.user_id IS NOT NULL AND i.created_at IS NOT NULL AND i.status <> 'Cancelled'
    )
),
-- The same, numbered from 1 for each customer.
numbered_purchases AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS position,
           count(*) OVER (PARTITION BY user_id) AS n_purchases
    FROM purchases
),
-- Every line that isn't cancelled, once for each matching row of users.
extracted_lines AS (
    SELECT i.id AS item_id, i.user_id, i.created_at AS purchased_at,
           p.brand, p.category, p.department, p.retail_price,
           u.gender, u.age, u.created_at AS user_created_at, u.country, u.city
    FROM order_items i
    LEFT JOIN users u ON i.user_id = u.id
    LEFT JOIN products p ON i.product_id = p.id
    WHERE i.status <> 'Cancelled'
),
-- Each order line once, replaced by its latest update if it has any.
merged_lines AS (
    SELECT item_id AS id, order_id, user_id, product_id, status, created_at, update_id AS last_update_id
    FROM item_updates
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
    UNION ALL
    SELECT DISTINCT id, order_id, user_id, product_id, status, created_at, NULL::BIGINT
    FROM order_items WHERE id NOT IN (SELECT item_id FROM item_updates)
),
-- Each example's tokens by feature: the whole value of a category, the non-empty pieces of a history.
token_lists AS (
    SELECT example_id, split, target, feature, feature IN ('brand', 'department', 'category') AS is_history,
           CASE WHEN feature IN ('gender', 'country', 'city') THEN [coalesce(text, 'NA')]
                ELSE list_filter(string_split(coalesce(text, 'NA'), ';'), lambda piece: piece <> '') END AS tokens
    FROM examples UNPIVOT INCLUDE NULLS (text FOR feature IN (gender, country, city, brand, department, category))
),
token_occurrences AS (
    SELECT * EXCLUDE (tokens), unnest(tokens) AS token, len(tokens) + 1 - generate_subscripts(tokens, 1) AS recency
    FROM token_lists
),
-- Square-root-balanced weights of the classes in train.
class_weights AS (
    SELECT target, sqrt(max(count(*)) OVER () / count(*)) AS weight
    FROM examples WHERE split = 'train' GROUP BY target
),
-- The stored model's tests, each with what it adds to the number of the leaf.
tree_tests AS (
    SELECT tree_no, test.feature AS feature, test.token AS token, test.border AS border, 1 << (place - 1) AS bit
    FROM (SELECT tree_no, unnest(tests) AS test, generate_subscripts(tests, 1) AS place FROM saved_trees)
),
holding_tests AS (
    SELECT DISTINCT example_id, tree_no, feature, bit FROM token_occurrences JOIN tree_tests USING (feature, token)
    UNION ALL
    SELECT example_id, tree_no, feature, bit FROM examples JOIN tree_tests ON feature = 'age' AND age > border
),
-- The leaf that each example reaches in each tree.
reached_leaves AS (
    SELECT e.example_id, e.split, e.target, t.tree_no,
           coalesce(h.leaf, 0) AS leaf, t.leaves[1 + coalesce(h.leaf, 0)] AS value
    FROM examples e
    JOIN saved_trees t ON true
    LEFT JOIN (SELECT example_id, tree_no, sum(bit)::INT AS leaf FROM holding_tests GROUP BY ALL) h
        ON h.example_id = e.example_id AND h.tree_no = t.tree_no
),
-- The stored model's margin for each buying customer: the highest among their rows of users.
customer_margins AS (
    SELECT user_id, max(margin) AS margin
    FROM (
        SELECT user_id, sum(leaves[1 + leaf]) AS margin
        FROM (
            SELECT user_id, gender, country, city, age, tree_no,
                   sum(CASE WHEN CASE feature
                       WHEN 'age' THEN age > border
                       WHEN 'gender' THEN coalesce(gender, 'NA') = token
                       WHEN 'country' THEN coalesce(country, 'NA') = token
                       WHEN 'city' THEN coalesce(city, 'NA') = token
                       WHEN 'brand' THEN list_contains(brands, token)
                       WHEN 'department' THEN list_contains(departments, token)
                       WHEN 'category' THEN list_contains(categories, token)
                   END THEN bit ELSE 0 END)::INT AS leaf
            FROM (
                SELECT user_id,
                       string_split(string_agg(brand, ';'), ';') AS brands,
                       string_split(string_agg(department, ';'), ';') AS departments,
                       string_split(string_agg(category, ';'), ';') AS categories
                FROM purchases GROUP BY user_id
            )
            LEFT JOIN (SELECT DISTINCT id, gender, country, city, age FROM users) ON user_id = id
            JOIN tree_tests ON true
            GROUP BY user_id, gender, country, city, age, tree_no
        ) JOIN saved_trees USING (tree_no)
        GROUP BY user_id, gender, country, city, age
    )
    GROUP BY user_id
),
labelled_scores AS (
    SELECT * FROM score_log WHERE score IS NOT NULL AND target IS NOT NULL
),
-- Each model's latest score for each customer.
current_scores AS (
    SELECT * FROM score_log WHERE user_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, user_id ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
)
