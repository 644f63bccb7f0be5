SELECT user_id, count(*) AS n_purchases, sum(is_target)::BIGINT AS n_target, max(created_at) AS last_at,
       last(brand ORDER BY created_at, id) AS last_brand,
       CASE WHEN count(*) > 1 THEN last(is_target ORDER BY created_at, id) END AS target
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY user_id
