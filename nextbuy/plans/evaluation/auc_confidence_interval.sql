WITH placed AS (
    SELECT model_name, target,
           CASE WHEN target = 1
               THEN (sum(1 - target) OVER up_to - sum(1 - target) OVER tied / 2) / nullif(sum(1 - target) OVER model, 0)
               ELSE 1 - (sum(target) OVER up_to - sum(target) OVER tied / 2) / nullif(sum(target) OVER model, 0)
           END AS placement
    FROM labelled_scores
    WINDOW model AS (PARTITION BY model_name), tied AS (PARTITION BY model_name, score),
           up_to AS (PARTITION BY model_name ORDER BY score)
),
estimates AS (
    SELECT model_name, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative,
           avg(placement) FILTER (target = 1) AS roc_auc,
           sqrt(var_samp(placement) FILTER (target = 1) / sum(target)
                + var_samp(placement) FILTER (target = 0) / sum(1 - target)) AS std_error
    FROM placed GROUP BY model_name
)
SELECT *, greatest(roc_auc - 1.96 * std_error, 0) AS ci_low, least(roc_auc + 1.96 * std_error, 1) AS ci_high
FROM estimates
WHERE n_positive >= 10 AND n_negative >= 10
