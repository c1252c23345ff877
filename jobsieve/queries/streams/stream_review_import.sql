WITH accepted AS (
    SELECT file_name, returned_at
    FROM ${review_file_audit} JOIN review_files USING (file_name)
    WHERE verdict = 'ok'
), scores AS (
    SELECT try_cast(round(id) AS BIGINT) AS position_id, try_cast(round(value) AS INTEGER) AS value,
           file_name, returned_at
    FROM ${sheet_records} JOIN accepted USING (file_name)
    UNION ALL SELECT position_id, value, NULL, NULL FROM assessments WHERE position_id IS NOT NULL
)
SELECT position_id, value, file_name
FROM scores
QUALIFY row_number() OVER (PARTITION BY position_id
                           ORDER BY returned_at DESC NULLS LAST, file_name DESC) = 1
