WITH dictionary AS (
    SELECT feature, token,
           (row_number() OVER (PARTITION BY feature ORDER BY count(DISTINCT example_id) DESC, token) - 1)::INT AS n
    FROM token_occurrences WHERE split = 'train' GROUP BY feature, token
),
numbers AS (
    SELECT DISTINCT example_id, feature, n FROM token_occurrences JOIN dictionary USING (feature, token)
)
SELECT example_id, split, age,
       coalesce(max(n) FILTER (feature = 'gender'), -1) AS gender_id,
       coalesce(max(n) FILTER (feature = 'country'), -1) AS country_id,
       coalesce(max(n) FILTER (feature = 'city'), -1) AS city_id,
       coalesce(list(n ORDER BY n) FILTER (feature = 'brand'), []) AS brand_ids,
       coalesce(list(n ORDER BY n) FILTER (feature = 'department'), []) AS department_ids,
       coalesce(list(n ORDER BY n) FILTER (feature = 'category'), []) AS category_ids,
       target, weight
FROM examples LEFT JOIN numbers USING (example_id) LEFT JOIN class_weights USING (target)
GROUP BY example_id, split, age, target, weight
