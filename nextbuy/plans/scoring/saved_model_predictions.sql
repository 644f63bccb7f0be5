SELECT example_id, split, target, sum(value) AS margin, 1 / (1 + exp(-sum(value))) AS score,
       (sum(value) > 0)::INT AS prediction
FROM reached_leaves
GROUP BY example_id, split, target
