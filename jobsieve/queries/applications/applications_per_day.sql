WITH spans AS (
    SELECT *, least(status_end_date - 1, max(status_start_date) OVER ()) AS last_day
    FROM ${dated_statuses}
), covered AS (
    SELECT position_id, status,
           status_start_date + unnest(range(last_day - status_start_date + 1))::INTEGER AS day
    FROM spans
)
SELECT day, status, count(DISTINCT position_id) AS postings FROM covered GROUP BY ALL
