SELECT title, status, company_name, salary, status_start_date, status_end_date,
       left(comments, 200) AS comments
FROM applications LEFT JOIN positions USING (position_id)
