SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, user_id)::INT AS position,
       user_id, score, scored_at
FROM current_scores
QUALIFY position <= 500
