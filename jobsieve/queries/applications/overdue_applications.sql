WITH statuses AS ${dated_statuses},
usual AS (
    SELECT status, quantile_disc(status_end_date - status_start_date, 0.9)::INTEGER AS usual_days
    FROM statuses
    WHERE status_end_date >= status_start_date
    GROUP BY status
)
SELECT sendout_id, position_id, status,
       ((SELECT max(status_start_date) FROM statuses) - status_start_date)::INTEGER AS days_waiting,
       usual_days,
       position_id IN (SELECT position_id FROM positions
                       QUALIFY date_registered = max(date_registered) OVER ()) AS still_listed
FROM statuses JOIN usual USING (status)
WHERE status_end_date IS NULL AND days_waiting > usual_days
  AND position_id NOT IN (SELECT position_id FROM statuses
                          WHERE status IN ('offer', 'rejected', 'withdrawn'))
