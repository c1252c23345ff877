WITH assessed AS (SELECT * FROM ${company_keys} WHERE name_key <> ''),
pairs AS (
    SELECT e.name_key AS one, c.name_key AS other, company_id, postings
    FROM (FROM ${employer_keys} ANTI JOIN assessed USING (name_key)) e
    JOIN assessed c ON abs(length(e.name_key) - length(c.name_key)) <= 2
)
SELECT one AS name_key, company_id, distance, postings
FROM ${name_distances}
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY one ORDER BY distance, company_id) = 1
