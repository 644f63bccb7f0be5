SELECT model_name, least(floor(10 * score), 9)::INT AS bin, count(*) AS n_rows, avg(score) AS mean_score,
       avg(target) AS target_rate, avg((score - target) * (score - target)) AS brier
FROM labelled_scores
GROUP BY model_name, bin
