WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){8}') THEN list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
           ) END AS fields
    FROM dataset_csv
),
judged AS (
    SELECT *,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN fields = ['gender', 'country', 'city', 'age', 'brand', 'department', 'category', 'target']
                    THEN 'header'
                WHEN fields[8] NOT IN ('0', '1') THEN 'bad_target'
                ELSE 'ok' END AS outcome
    FROM records
),
cleaned AS (
    SELECT line_id, outcome,
           CASE WHEN outcome = 'ok' THEN list_transform(fields, lambda f: CASE WHEN f IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NULL', 'NaN', 'n/a', 'nan', 'null'
           ) THEN 'NA' ELSE f END) END AS v
    FROM judged
)
SELECT line_id, outcome, v[1] AS gender, v[2] AS country, v[3] AS city,
       CASE WHEN regexp_full_match(v[4], '-?[0-9]+(\.[0-9]+)?') THEN try_cast(v[4] AS DOUBLE) END AS age,
       v[5] AS brand, v[6] AS department, v[7] AS category, v[8]::INT AS target
FROM cleaned
