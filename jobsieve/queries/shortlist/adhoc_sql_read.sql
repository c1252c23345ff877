WITH history AS ${application_history}, active AS ${active_applications}
SELECT g.company_name AS employer, count(*) AS shortlisted,
       (SELECT count(*) FROM history h WHERE h.company_name = g.company_name) AS history_rows,
       (SELECT count(*) FROM active a WHERE a.company_name = trim(g.company_name, ' ')) AS open_rows
FROM ${gold_shortlist} g
WHERE g.company_name IS NOT NULL
GROUP BY g.company_name
