WITH ranked AS (
    SELECT *, first(position_id) OVER job AS kept_id, first(date_registered) OVER job AS kept_date
    FROM positions
    WHERE title IS NOT NULL AND company_name IS NOT NULL
    WINDOW job AS (PARTITION BY title, company_name ORDER BY url, position_id)
)
SELECT position_id, url, title, company_name, kept_id, kept_date
FROM ranked
WHERE date_registered = (SELECT max(date_registered) FROM positions)
  AND kept_date IS DISTINCT FROM date_registered
