SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS label_auc
FROM (
    SELECT model_name,
           count(*) FILTER (score > 0.5 AND target = 1) AS tp, count(*) FILTER (score > 0.5 AND target = 0) AS fp,
           count(*) FILTER (score <= 0.5 AND target = 1) AS fn, count(*) FILTER (score <= 0.5 AND target = 0) AS tn
    FROM labelled_scores GROUP BY model_name
)
