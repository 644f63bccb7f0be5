WITH binned AS (
    SELECT split, feature, token AS bin FROM token_occurrences WHERE NOT is_history
    UNION ALL SELECT split, 'age', floor(age / 10)::BIGINT::VARCHAR FROM examples
    UNION ALL SELECT split, 'target', target::VARCHAR FROM examples
),
counted AS (
    SELECT held_out.split, feature,
           count(*) FILTER (binned.split <> 'train') + 0.5 AS in_split,
           count(*) FILTER (binned.split = 'train') + 0.5 AS in_train
    FROM (SELECT DISTINCT split FROM examples WHERE split <> 'train') held_out
    JOIN binned ON binned.split IN ('train', held_out.split)
    GROUP BY held_out.split, feature, bin
),
shares AS (
    SELECT split, feature,
           in_split::DOUBLE / sum(in_split) OVER compared AS a, in_train::DOUBLE / sum(in_train) OVER compared AS b
    FROM counted WINDOW compared AS (PARTITION BY split, feature)
)
SELECT split, feature, count(*) AS n_bins, sum((a - b) * ln(a / b)) AS stability_index
FROM shares
GROUP BY split, feature
