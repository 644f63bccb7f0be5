WITH margins AS (
    SELECT split, target, sum(value) AS margin, (sum(value) > 0)::INT AS prediction
    FROM reached_leaves WHERE split = 'test' GROUP BY example_id, split, target
),
ranked AS (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM margins WINDOW ranking AS (PARTITION BY split ORDER BY margin)
)
SELECT count(*) AS n_rows,
       (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
       avg((prediction = target)::INT) AS accuracy,
       coalesce(sum(prediction * target) / nullif(sum(prediction), 0), 0) AS "precision",
       coalesce(sum(prediction * target) / nullif(sum(target), 0), 0) AS recall,
       coalesce(2 * sum(prediction * target) / nullif(sum(prediction + target), 0), 0) AS f1_score
FROM ranked
