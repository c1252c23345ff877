SELECT trim(lower(company_name), ' ') AS name_key, count(*) AS postings
FROM positions
WHERE name_key <> ''
GROUP BY ALL
