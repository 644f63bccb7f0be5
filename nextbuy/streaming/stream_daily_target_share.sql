SELECT created_at::DATE AS day, department, count(*) AS n_purchases, sum(is_target)::BIGINT AS n_target,
       avg(is_target) AS target_share
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY day, department
