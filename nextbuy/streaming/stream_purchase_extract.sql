SELECT i.id AS item_id, i.user_id, i.created_at AS purchased_at,
       p.brand, p.category, p.department, p.retail_price, u.gender, u.age, u.country, u.city
FROM (SELECT DISTINCT * FROM order_items) i
LEFT JOIN users u ON i.user_id = u.id
LEFT JOIN products p ON i.product_id = p.id
WHERE i.status <> 'Cancelled'
