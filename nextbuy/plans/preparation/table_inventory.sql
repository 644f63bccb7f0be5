SELECT table_name, list(column_name ORDER BY ordinal_position) AS column_names, n_rows
FROM (
    SELECT 'order_items' AS table_name, count(*) AS n_rows FROM order_items
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'target_brands', count(*) FROM target_brands
    UNION ALL SELECT 'item_updates', count(*) FROM item_updates
    UNION ALL SELECT 'examples', count(*) FROM examples
    UNION ALL SELECT 'dataset_csv', count(*) FROM dataset_csv
    UNION ALL SELECT 'saved_trees', count(*) FROM saved_trees
    UNION ALL SELECT 'score_log', count(*) FROM score_log
    UNION ALL SELECT 'run_reports', count(*) FROM run_reports
) JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows
