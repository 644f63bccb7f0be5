SELECT split, target, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share, weight
FROM examples LEFT JOIN class_weights USING (target)
GROUP BY split, target, weight
