SELECT *, tp / (tp + fp) AS "precision",
       tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS recall,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS false_positive_rate
FROM (
    SELECT DISTINCT model_name, score AS threshold,
           (sum(target) OVER down_to)::BIGINT AS tp, (sum(1 - target) OVER down_to)::BIGINT AS fp
    FROM labelled_scores WINDOW down_to AS (PARTITION BY model_name ORDER BY score DESC)
)
