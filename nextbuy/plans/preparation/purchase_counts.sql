SELECT user_id, count(purchased_at) AS n_purchases
FROM extracted_lines
WHERE user_id IS NOT NULL
GROUP BY user_id
