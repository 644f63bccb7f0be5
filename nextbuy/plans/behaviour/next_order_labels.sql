WITH lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY ordered_at DESC, order_id DESC) = 1 AS in_last
    FROM (
        SELECT *, min(created_at) OVER (PARTITION BY user_id, order_id) AS ordered_at
        FROM purchases WHERE order_id IS NOT NULL
    )
)
SELECT user_id, max(order_id) FILTER (in_last) AS last_order_id,
       count(DISTINCT order_id) FILTER (NOT in_last) AS n_prior_orders,
       count(*) FILTER (NOT in_last) AS n_prior_purchases,
       list_sort(list(DISTINCT brand) FILTER (NOT in_last)) AS prior_brands,
       max(is_target) FILTER (in_last) AS target
FROM lines
GROUP BY user_id
HAVING n_prior_orders > 0
