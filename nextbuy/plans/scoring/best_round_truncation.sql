WITH staged AS (
    SELECT tree_no, split, target, sum(value) OVER (PARTITION BY example_id ORDER BY tree_no) AS margin
    FROM reached_leaves
),
ranked AS (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM staged WINDOW ranking AS (PARTITION BY tree_no, split ORDER BY margin)
),
quality AS (
    SELECT split, tree_no,
           (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
           (avg((margin > 0)::INT) FILTER (target = 1) + avg((margin <= 0)::INT) FILTER (target = 0)) / 2 AS label_auc
    FROM ranked GROUP BY tree_no, split
)
SELECT split, tree_no AS best_tree_no, roc_auc, label_auc
FROM quality
WHERE tree_no = coalesce(
    (SELECT tree_no FROM quality WHERE split = 'validation' AND roc_auc IS NOT NULL
     ORDER BY roc_auc DESC, tree_no LIMIT 1),
    (SELECT max(tree_no) FROM saved_trees)
)
