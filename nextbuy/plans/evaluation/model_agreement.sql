WITH shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.score AS x, b.score AS y
    FROM current_scores a JOIN current_scores b ON a.user_id = b.user_id AND a.model_name < b.model_name
),
ranked AS (
    SELECT *,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM shared
    WINDOW by_x AS (PARTITION BY model_a, model_b ORDER BY x), by_y AS (PARTITION BY model_a, model_b ORDER BY y)
)
SELECT model_a, model_b, count(*) AS n_users, count(*) FILTER ((x > 0.5) <> (y > 0.5)) AS n_disagree,
       avg(abs(x - y)) AS mean_gap,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS rank_correlation
FROM ranked
GROUP BY model_a, model_b
