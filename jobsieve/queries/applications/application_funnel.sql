SELECT coalesce(source_name, '') AS source_name, count(DISTINCT position_id) AS applied,
       count(DISTINCT position_id) FILTER (trim(lower(status), ' ') = 'interview') AS interviewed,
       count(DISTINCT position_id) FILTER (trim(lower(status), ' ') = 'offer') AS offered,
       count(DISTINCT position_id) FILTER (trim(lower(status), ' ') = 'rejected') AS rejected,
       offered / applied AS offer_rate
FROM applications LEFT JOIN positions USING (position_id)
WHERE position_id IS NOT NULL
GROUP BY 1
