SELECT cutoff, user_id, count(*) FILTER (is_known) AS n_history,
       list_sort(list(DISTINCT brand) FILTER (is_known)) AS brands,
       arg_max(brand, position) FILTER (is_known) AS last_brand,
       arg_min(is_target, position) FILTER (created_at >= cutoff) AS target
FROM (
    SELECT *, created_at < cutoff AND loaded_at < cutoff AS is_known
    FROM (
        SELECT *, unnest([DATE '2024-01-01', DATE '2024-04-01', DATE '2024-07-01', DATE '2024-10-01']) AS cutoff
        FROM numbered_purchases
    )
)
GROUP BY cutoff, user_id
HAVING n_history > 0 AND target IS NOT NULL
