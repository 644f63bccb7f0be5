WITH states AS (
    SELECT DISTINCT 'old' AS state, id, user_id, product_id, status, created_at FROM order_items
    UNION ALL SELECT 'new', id, user_id, product_id, status, created_at FROM merged_lines
),
last_purchases AS (
    SELECT state, user_id, (coalesce(p.brand, 'NA') IN (SELECT brand FROM target_brands))::INT AS target
    FROM states s LEFT JOIN products p ON s.product_id = p.id
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND status <> 'Cancelled'
    QUALIFY count(*) OVER (PARTITION BY state, user_id) > 1
        AND row_number() OVER (PARTITION BY state, user_id ORDER BY created_at DESC, s.id DESC) = 1
)
SELECT *, CASE WHEN old_target IS NULL THEN 'added' WHEN new_target IS NULL THEN 'removed' ELSE 'flipped' END AS change
FROM (
    SELECT user_id, max(target) FILTER (state = 'old') AS old_target, max(target) FILTER (state = 'new') AS new_target
    FROM last_purchases GROUP BY user_id
)
WHERE old_target IS DISTINCT FROM new_target
