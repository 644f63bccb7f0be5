SELECT example_id, feature, token, count(*)::INT AS occurrences, min(recency)::INT AS recency
FROM token_occurrences
WHERE is_history
GROUP BY example_id, feature, token
