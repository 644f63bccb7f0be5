SELECT DISTINCT score_id, p.id AS item_id, model_name, s.user_id, scored_at, p.created_at AS purchased_at
FROM score_log s JOIN purchases p ON p.user_id = s.user_id
WHERE score > 0.5 AND p.is_target = 1 AND p.created_at > scored_at AND p.created_at <= scored_at + INTERVAL 30 DAY
