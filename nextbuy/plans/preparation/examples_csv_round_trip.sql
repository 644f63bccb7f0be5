SELECT example_id, split, v[1] AS gender, v[2] AS country, v[3] AS city, age,
       v[4] AS brand, v[5] AS department, v[6] AS category, target
FROM (
    SELECT example_id, split, age, target,
           list_transform([gender, country, city, brand, department, category], lambda f: CASE WHEN f NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NULL', 'NaN', 'n/a', 'nan', 'null'
           ) THEN f ELSE 'NA' END) AS v
    FROM examples
)
