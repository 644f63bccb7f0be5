SELECT model_name, count(*) AS n_rows, avg(loss) AS log_loss, sum(weight * loss) / sum(weight) AS weighted_log_loss
FROM (
    SELECT *, sqrt(max(class_rows) OVER (PARTITION BY model_name) / class_rows) AS weight
    FROM (
        SELECT model_name, count(*) OVER (PARTITION BY model_name, target) AS class_rows,
               -ln(greatest(CASE WHEN target = 1 THEN score ELSE 1 - score END, 1e-15)) AS loss
        FROM labelled_scores
    )
)
GROUP BY model_name
