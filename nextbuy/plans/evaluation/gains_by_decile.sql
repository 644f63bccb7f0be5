WITH deciles AS (
    SELECT model_name, decile, count(*) AS n_rows, sum(target)::BIGINT AS n_positive, min(score) AS min_score
    FROM (
        SELECT *, (10 * (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, score_id) - 1)
                   // count(*) OVER (PARTITION BY model_name) + 1)::INT AS decile
        FROM labelled_scores
    )
    GROUP BY model_name, decile
)
SELECT *,
       sum(n_positive) OVER (model ORDER BY decile) / nullif(sum(n_positive) OVER model, 0) AS captured,
       n_positive / n_rows / nullif(sum(n_positive) OVER model / sum(n_rows) OVER model, 0) AS lift
FROM deciles
WINDOW model AS (PARTITION BY model_name)
