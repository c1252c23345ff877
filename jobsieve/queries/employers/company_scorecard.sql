SELECT c.company_id, c.score, count(p.position_id) AS postings,
       count(*) FILTER (date_registered = (SELECT max(date_registered) FROM positions))
           AS live_postings,
       count(value) AS scored_postings,
       count(*) FILTER (p.position_id IN (SELECT position_id FROM applications)) AS applied_postings,
       avg(value) AS mean_value
FROM ${company_keys} c
LEFT JOIN positions p ON trim(lower(p.company_name), ' ') = c.name_key
LEFT JOIN assessments a ON a.position_id = p.position_id
GROUP BY c.company_id, c.score
