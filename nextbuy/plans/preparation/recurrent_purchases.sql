SELECT item_id, user_id, count(purchased_at) OVER (PARTITION BY user_id) AS n_purchases, purchased_at,
       coalesce(gender, 'NA') AS gender, coalesce(country, 'NA') AS country, coalesce(city, 'NA') AS city, age,
       coalesce(brand, 'NA') AS brand, coalesce(department, 'NA') AS department,
       coalesce(category, 'NA') AS category, retail_price
FROM extracted_lines
WHERE user_id IS NOT NULL
QUALIFY n_purchases > 1
