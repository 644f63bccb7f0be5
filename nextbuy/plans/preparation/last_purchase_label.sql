SELECT user_id, n_purchases, id AS item_id, created_at AS purchased_at,
       string_split(brand, ';')[-1] AS last_brand,
       (string_split(brand, ';')[-1] IN (SELECT brand FROM target_brands))::INT AS target
FROM numbered_purchases
WHERE position = n_purchases AND n_purchases > 1
