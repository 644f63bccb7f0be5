WITH located AS (
    SELECT model_name, coalesce(country, 'NA') AS country, score, target
    FROM labelled_scores LEFT JOIN (SELECT DISTINCT id, coalesce(country, 'NA') AS country FROM users) ON user_id = id
),
ranked AS (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM located WINDOW ranking AS (PARTITION BY model_name, country ORDER BY score)
)
SELECT model_name, country, count(*) AS n_rows, sum(target)::BIGINT AS n_positive,
       (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc
FROM ranked
GROUP BY model_name, country
