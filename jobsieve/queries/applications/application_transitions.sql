WITH steps AS (
    SELECT status AS from_status, lead(status) OVER history AS to_status,
           lead(status_start_date) OVER history - status_start_date AS days
    FROM ${dated_statuses}
    WINDOW history AS (PARTITION BY position_id ORDER BY status_start_date, sendout_id)
)
SELECT from_status, to_status, count(*) AS moves, avg(days) AS mean_days,
       median(days)::DOUBLE AS median_days
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
