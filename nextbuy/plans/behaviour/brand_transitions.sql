SELECT a.brand AS from_brand, b.brand AS to_brand, count(*) AS n_transitions, count(DISTINCT a.user_id) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.brand) AS probability
FROM numbered_purchases a JOIN numbered_purchases b ON a.user_id = b.user_id AND a.position + 1 = b.position
GROUP BY a.brand, b.brand
