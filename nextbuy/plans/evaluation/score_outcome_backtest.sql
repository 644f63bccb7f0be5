SELECT score_id, model_name, score, p.id AS next_item_id, p.created_at AS next_purchased_at, p.is_target AS outcome
FROM score_log s LEFT JOIN purchases p ON p.user_id = s.user_id AND p.created_at > s.scored_at
WHERE s.user_id IS NOT NULL AND scored_at IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY p.created_at, p.id) = 1
