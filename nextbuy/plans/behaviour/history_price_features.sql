SELECT user_id, count(*) AS n_history, count(retail_price) AS n_priced,
       avg(retail_price) AS mean_price, max(retail_price) AS max_price,
       max(retail_price) FILTER (position = n_purchases - 1) AS last_price,
       (max(created_at)::DATE - (SELECT min(u.created_at) FROM users u WHERE u.id = user_id)::DATE)::INT AS tenure_days
FROM numbered_purchases
WHERE position < n_purchases
GROUP BY user_id
