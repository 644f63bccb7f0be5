SELECT feature, token, count(*) AS n_examples, sum(target)::BIGINT AS n_positive, avg(target) AS target_rate,
       avg(target) / (SELECT nullif(avg(target), 0) FROM examples WHERE split = 'train') AS lift
FROM (SELECT DISTINCT example_id, target, feature, token FROM token_occurrences WHERE is_history AND split = 'train')
GROUP BY feature, token
