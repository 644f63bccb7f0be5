SELECT user_id, position, id AS item_id,
       (sum(is_target) OVER earlier)::BIGINT AS n_prior_target,
       count(DISTINCT brand) OVER earlier AS n_prior_brands,
       last_value(brand) OVER earlier AS previous_brand,
       (epoch_us(created_at) - epoch_us(last_value(created_at) OVER earlier)) // 1000000 AS gap_seconds,
       is_target AS target
FROM numbered_purchases
WINDOW earlier AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY position > 1
