SELECT *
FROM (
    SELECT model_name, score AS threshold, count(*) OVER down_to AS n_selected,
           (sum(target) OVER down_to)::BIGINT AS tp,
           2 * sum(target) OVER down_to / (count(*) OVER down_to + sum(target) OVER model) AS f1_score,
           coalesce(2 * sum(target * (score > 0.5)::INT) OVER model
                    / nullif(sum(target + (score > 0.5)::INT) OVER model, 0), 0) AS default_f1
    FROM labelled_scores
    WINDOW model AS (PARTITION BY model_name), down_to AS (PARTITION BY model_name ORDER BY score DESC)
)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold DESC) = 1
