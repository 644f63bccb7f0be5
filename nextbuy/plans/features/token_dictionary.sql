SELECT feature, token,
       (row_number() OVER (PARTITION BY feature ORDER BY count(DISTINCT example_id) DESC, token) - 1)::INT AS token_id,
       count(DISTINCT example_id) AS n_examples, count(*) AS n_occurrences
FROM token_occurrences
WHERE is_history AND split = 'train'
GROUP BY feature, token
