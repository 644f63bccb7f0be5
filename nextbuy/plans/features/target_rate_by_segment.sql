SELECT grouping(gender, country, age_band)::INT AS level, gender, country, age_band,
       count(*) AS n_examples, sum(target)::BIGINT AS n_positive, avg(target) AS target_rate
FROM (
    SELECT coalesce(gender, 'NA') AS gender, coalesce(country, 'NA') AS country,
           (10 * floor(age / 10))::BIGINT AS age_band, target
    FROM examples
)
GROUP BY CUBE (gender, country, age_band)
HAVING count(*) > 0
