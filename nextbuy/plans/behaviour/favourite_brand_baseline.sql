WITH favourites AS (
    SELECT user_id, brand AS predicted_brand,
           sum(sum(is_target)) OVER (PARTITION BY user_id) / sum(count(*)) OVER (PARTITION BY user_id) AS target_share
    FROM numbered_purchases WHERE position < n_purchases
    GROUP BY user_id, brand
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, max(position) DESC) = 1
)
SELECT user_id, predicted_brand, brand AS actual_brand, predicted_brand = brand AS is_hit, target_share,
       is_target AS target
FROM favourites JOIN numbered_purchases USING (user_id)
WHERE position = n_purchases
