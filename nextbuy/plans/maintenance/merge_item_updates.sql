SELECT id, order_id, user_id, product_id, status, created_at, last_update_id FROM merged_lines
