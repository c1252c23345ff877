WITH filled AS (
    SELECT coalesce(source_name, '') AS source_name, coalesce(experience, '') AS experience,
           coalesce(employment_type, '') AS employment_type,
           nullif(trim(lower(company_name), ' '), '') AS employer,
           date_registered = max(date_registered) OVER () AS is_current
    FROM ${silver_rebuild}
)
SELECT source_name, experience, employment_type, count(*) AS postings,
       count(*) FILTER (is_current) AS current_postings, count(DISTINCT employer) AS employers
FROM filled
GROUP BY CUBE (source_name, experience, employment_type)
HAVING count(*) > 0
