WITH closed AS ${closed_statuses},
causes AS (
    SELECT * FROM closed JOIN (SELECT DISTINCT * FROM rejection_requests) USING (position_id)
    WHERE status_end_date IS NOT NULL
)
FROM ${with_rejections}
