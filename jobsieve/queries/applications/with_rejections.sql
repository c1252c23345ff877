-- The rows of `closed` followed by a rejection for each row of `causes`.
SELECT * EXCLUDE (closes, closed_by), sendout_id AS origin_id, NULL::BIGINT AS request_id FROM closed
UNION ALL
SELECT (SELECT max(sendout_id) FROM applications)
           + row_number() OVER (ORDER BY md5(sendout_id || '|' || request_id)),
       position_id, applied_date, 'rejected', status_end_date, NULL, hr_person, other_people,
       comment, sendout_id, request_id
FROM causes
