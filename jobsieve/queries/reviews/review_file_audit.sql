WITH faults AS (
    SELECT file_name, record_no,
           CASE WHEN NOT complete THEN 1
                WHEN NOT numbers THEN 2
                WHEN round(value) NOT BETWEEN -2147483648 AND 2147483647 THEN 3
                WHEN id IS NULL THEN 4
                WHEN round(id) NOT IN (SELECT position_id FROM positions) THEN 5
                WHEN row_number() OVER (PARTITION BY file_name, round(id) ORDER BY record_no) > 1
                    THEN 6 END AS fault
    FROM ${sheet_records}
)
SELECT file_name,
       coalesce(['field_count', 'not_a_number', 'value_range', 'blank_id', 'unknown_id',
                 'repeated_id'][min(fault)], 'ok') AS verdict,
       first(record_no ORDER BY fault, record_no) FILTER (fault IS NOT NULL) AS first_bad_record
FROM review_files LEFT JOIN faults USING (file_name)
GROUP BY file_name
