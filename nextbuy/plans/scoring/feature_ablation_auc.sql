WITH variants AS (
    SELECT unnest(['', 'age', 'gender', 'country', 'city', 'brand', 'department', 'category']) AS ablated
),
kept_bits AS (
    SELECT ablated, tree_no, coalesce(sum(bit) FILTER (feature <> ablated), 0)::INT AS bits
    FROM variants JOIN tree_tests ON true GROUP BY ablated, tree_no
),
margins AS (
    SELECT ablated, target, sum(leaves[1 + (leaf & bits)]) AS margin
    FROM reached_leaves JOIN kept_bits USING (tree_no) JOIN saved_trees USING (tree_no)
    WHERE split = 'test' GROUP BY ablated, example_id, target
),
ranked AS (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM margins WINDOW ranking AS (PARTITION BY ablated ORDER BY margin)
),
aucs AS (
    SELECT ablated,
           (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc
    FROM ranked GROUP BY ablated
)
SELECT ablated AS feature, (SELECT count(*) FROM tree_tests t WHERE t.feature = variants.ablated) AS n_tests,
       (SELECT auc FROM aucs WHERE ablated = '') AS full_auc, auc AS ablated_auc
FROM variants LEFT JOIN aucs USING (ablated)
WHERE ablated <> ''
