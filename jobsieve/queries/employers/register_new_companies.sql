WITH spellings AS (
    SELECT trim(lower(company_name), ' ') AS name_key, company_name, count(*) AS n
    FROM positions
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(company_id), 999) FROM companies)
           + row_number() OVER (ORDER BY md5(name_key)) AS company_id,
       name_key, first(company_name ORDER BY n DESC, company_name) AS company_name,
       sum(n)::BIGINT AS postings
FROM spellings ANTI JOIN ${company_keys} USING (name_key)
WHERE name_key <> ''
GROUP BY name_key
