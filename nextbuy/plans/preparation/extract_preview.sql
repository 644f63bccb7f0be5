SELECT row_number() OVER (
           ORDER BY purchased_at NULLS LAST, item_id,
                    gender NULLS LAST, country NULLS LAST, city NULLS LAST, age NULLS LAST
       )::INT AS position,
       item_id, user_id, purchased_at, brand, category, department, retail_price, gender, age, country, city
FROM extracted_lines
ORDER BY position
LIMIT 5
