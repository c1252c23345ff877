SELECT position_id, trim(title, ' ') AS title, status, trim(company_name, ' ') AS company_name,
       salary, status_start_date, status_end_date, left(comments, 200) AS comments
FROM applications LEFT JOIN positions USING (position_id)
WHERE status_end_date IS NULL
ORDER BY status DESC NULLS FIRST, status_start_date NULLS LAST, sendout_id
