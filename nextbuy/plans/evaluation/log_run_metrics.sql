WITH parsed AS (
    SELECT run_id, report_id, finished_at,
           list_transform(['$.train', '$.eval', '$.test'], lambda path:
               CASE WHEN json_type(document, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string(document, path) AS DOUBLE) END
           ) AS scores
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM run_reports)
),
chosen AS (
    SELECT * FROM parsed
    WHERE scores[1] BETWEEN 0 AND 1 AND scores[2] BETWEEN 0 AND 1 AND scores[3] BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC NULLS LAST, report_id DESC) = 1
)
SELECT run_id, unnest(['train_auc', 'val_auc', 'test_auc']) AS metric, unnest(scores) AS value, report_id
FROM chosen
