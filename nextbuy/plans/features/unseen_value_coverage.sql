WITH unseen AS (
    SELECT example_id, feature, token FROM token_occurrences
    QUALIFY NOT bool_or(split = 'train') OVER (PARTITION BY feature, token)
)
SELECT split, feature, count(DISTINCT example_id) AS n_examples,
       count(DISTINCT example_id) FILTER (token IS NOT NULL) AS n_affected, count(DISTINCT token) AS n_unseen
FROM token_lists LEFT JOIN unseen USING (example_id, feature)
WHERE split <> 'train'
GROUP BY split, feature
