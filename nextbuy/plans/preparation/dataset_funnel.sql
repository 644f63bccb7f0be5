WITH usable AS (
    SELECT * FROM extracted_lines WHERE user_id IS NOT NULL AND purchased_at IS NOT NULL
),
recurrent AS (
    SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY user_id) > 1
),
profiles AS (
    SELECT DISTINCT user_id, coalesce(gender, 'NA'), coalesce(country, 'NA'), coalesce(city, 'NA'), age FROM recurrent
)
SELECT 1 AS step, 'source' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM order_items
UNION ALL SELECT 2, 'not_cancelled', count(*), count(DISTINCT user_id) FROM order_items WHERE status <> 'Cancelled'
UNION ALL SELECT 3, 'joined', count(*), count(DISTINCT user_id) FROM extracted_lines
UNION ALL SELECT 4, 'usable', count(*), count(DISTINCT user_id) FROM usable
UNION ALL SELECT 5, 'recurrent', count(*), count(DISTINCT user_id) FROM recurrent
UNION ALL SELECT 6, 'examples', count(*), count(DISTINCT user_id) FROM profiles
