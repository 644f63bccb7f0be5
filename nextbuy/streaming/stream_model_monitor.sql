SELECT model_name, date_trunc('week', scored_at)::DATE - days_back AS window_start,
       count(*) AS n_scores, count(target) AS n_labelled, avg(score) AS mean_score,
       coalesce(avg(target) FILTER (score > 0.5), 0) AS "precision",
       coalesce(avg((score > 0.5)::INT) FILTER (target = 1), 0) AS recall
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM (SELECT DISTINCT * FROM score_log))
WHERE scored_at IS NOT NULL AND score IS NOT NULL
GROUP BY model_name, window_start
