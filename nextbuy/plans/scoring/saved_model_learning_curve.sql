WITH staged AS (
    SELECT tree_no, split, target, coalesce(weight, 1) AS weight,
           sum(value) OVER (PARTITION BY example_id ORDER BY tree_no) AS margin
    FROM reached_leaves LEFT JOIN class_weights USING (target)
),
ranked AS (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM staged WINDOW ranking AS (PARTITION BY tree_no, split ORDER BY margin)
),
quality AS (
    SELECT tree_no, split, sum(weight * ln(1 + exp((1 - 2 * target) * margin))) / sum(weight) AS logloss,
           (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc
    FROM ranked GROUP BY tree_no, split
)
SELECT tree_no, max(logloss) FILTER (split = 'train') AS train_logloss,
       max(logloss) FILTER (split = 'validation') AS validation_logloss,
       max(auc) FILTER (split = 'validation') AS validation_auc
FROM saved_trees LEFT JOIN quality USING (tree_no)
GROUP BY tree_no
