SELECT * REPLACE (trim(lower(status), ' ') AS status)
FROM applications
WHERE position_id IS NOT NULL AND status IS NOT NULL AND status_start_date IS NOT NULL
