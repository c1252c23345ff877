SELECT position_id,
       CASE WHEN title LIKE '%junior%' OR lower(description) LIKE '%junior%' THEN 'junior'
            WHEN title LIKE '%senior%' OR lower(description) LIKE '%senior%' THEN 'senior'
            ELSE 'middle' END AS seniority
FROM positions
