WITH accepted AS (
    SELECT sheet_name FROM review_rows
    GROUP BY sheet_name
    HAVING count(*) = count(DISTINCT position_id)
       AND bool_and(position_id IN (SELECT position_id FROM positions))
       AND count(*) FILTER (round(value) NOT BETWEEN -2147483648 AND 2147483647) = 0
), won AS (
    SELECT position_id, round(value)::INTEGER AS value, sheet_name
    FROM review_rows JOIN accepted USING (sheet_name)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY returned_at DESC, sheet_name DESC) = 1
)
SELECT position_id, if(sheet_name IS NULL, a.value, won.value) AS value,
       CASE WHEN a.position_id IS NULL THEN 'inserted'
            WHEN sheet_name IS NOT NULL AND a.value IS DISTINCT FROM won.value THEN 'updated'
            ELSE 'unchanged' END AS action,
       sheet_name
FROM assessments a FULL JOIN won USING (position_id)
WHERE position_id IS NOT NULL
