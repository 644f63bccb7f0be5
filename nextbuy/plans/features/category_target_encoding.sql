WITH counted AS (
    SELECT example_id, split, feature,
           CASE WHEN split = 'train' THEN count(label) OVER earlier ELSE count(label) OVER everyone END AS n,
           CASE WHEN split = 'train' THEN sum(label) OVER earlier ELSE sum(label) OVER everyone END AS s
    FROM (SELECT *, CASE WHEN split = 'train' THEN target END AS label FROM token_occurrences WHERE NOT is_history)
    WINDOW everyone AS (PARTITION BY feature, token),
           earlier AS (PARTITION BY feature, token ORDER BY example_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
rates AS (
    SELECT *, (coalesce(s, 0) + (SELECT avg(target) FROM examples WHERE split = 'train')) / (n + 1) AS rate FROM counted
)
SELECT example_id, split,
       max(rate) FILTER (feature = 'gender') AS gender_rate,
       max(rate) FILTER (feature = 'country') AS country_rate,
       max(rate) FILTER (feature = 'city') AS city_rate
FROM rates
GROUP BY example_id, split
