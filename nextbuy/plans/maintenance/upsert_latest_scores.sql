SELECT *, lead(score) OVER latest_first AS previous_score
FROM (
    SELECT DISTINCT model_name, user_id, score_id, scored_at, score
    FROM score_log WHERE user_id IS NOT NULL AND score IS NOT NULL
)
WINDOW latest_first AS (PARTITION BY model_name, user_id ORDER BY scored_at DESC NULLS LAST, score_id DESC)
QUALIFY row_number() OVER latest_first = 1
