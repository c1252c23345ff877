WITH jobs AS (
    SELECT position_id, date_registered, nullif(trim(lower(title), ' '), '') AS title,
           nullif(trim(lower(company_name), ' '), '') AS employer
    FROM positions
)
SELECT live.position_id, count(DISTINCT a.position_id) AS applied_postings,
       first(a.position_id ORDER BY status_start_date DESC NULLS LAST, sendout_id DESC)
           AS last_position_id,
       first(a.status ORDER BY status_start_date DESC NULLS LAST, sendout_id DESC) AS last_status
FROM jobs live
JOIN jobs other USING (title, employer)
JOIN applications a ON a.position_id = other.position_id
WHERE live.date_registered = (SELECT max(date_registered) FROM positions)
  AND other.position_id <> live.position_id
GROUP BY ALL
