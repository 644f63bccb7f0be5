-- ROC-AUC from the sum of the positives' mean ranks (the Mann-Whitney statistic).
SELECT model_name, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative,
       (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM labelled_scores WINDOW ranking AS (PARTITION BY model_name ORDER BY score)
)
GROUP BY model_name
