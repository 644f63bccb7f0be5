SELECT l.user_id, l.id AS item_id,
       count(*) FILTER (p.id = l.id) > 1 AS is_repeated,
       count(*) FILTER (p.id <> l.id AND p.order_id = l.order_id) > 0 AS shares_order,
       count(DISTINCT p.is_target) FILTER (p.created_at = l.created_at) = 2 AS tie_decides
FROM numbered_purchases l JOIN purchases p ON p.user_id = l.user_id
WHERE l.position = l.n_purchases AND l.n_purchases > 1
GROUP BY l.user_id, l.id
