-- The history with open statuses ended by their posting's first request.
SELECT a.* REPLACE (if(closes, requested_at::DATE, status_end_date) AS status_end_date),
       if(closes, request_id, NULL) AS closed_by
FROM (SELECT *, status_end_date IS NULL AND status <> 'rejected' AS closes FROM applications) a
LEFT JOIN (SELECT * FROM rejection_requests
           QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY requested_at, request_id) = 1
) r ON r.position_id = a.position_id
