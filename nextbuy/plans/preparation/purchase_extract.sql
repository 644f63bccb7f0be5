SELECT user_id, brand, category, department, retail_price, gender, age, user_created_at, country, city, purchased_at
FROM extracted_lines
