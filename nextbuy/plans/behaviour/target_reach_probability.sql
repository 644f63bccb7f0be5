WITH RECURSIVE steps AS (
    SELECT a.brand AS from_brand, b.brand AS to_brand, b.is_target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.brand) AS p
    FROM numbered_purchases a JOIN numbered_purchases b ON a.user_id = b.user_id AND a.position + 1 = b.position
    GROUP BY a.brand, b.brand, b.is_target
    -- A step of probability 0 keeps brands without any transition in the result.
    UNION ALL SELECT DISTINCT brand, brand, 0, 0 FROM purchases
),
reach AS (
    SELECT DISTINCT brand, 0 AS horizon, 0::DOUBLE AS probability FROM purchases
    UNION ALL
    SELECT from_brand, horizon + 1, sum(p * CASE WHEN is_target = 1 THEN 1 ELSE probability END)
    FROM steps JOIN reach ON to_brand = brand
    WHERE horizon < 10
    GROUP BY from_brand, horizon
)
SELECT * FROM reach WHERE horizon > 0
