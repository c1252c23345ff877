WITH matched AS (
    SELECT s.position_id, s.company_name, coalesce(c.company_id, s.company_id) AS company_id,
           c.company_id IS NOT NULL AS linked
    FROM ${silver_rebuild} s
    LEFT JOIN companies c ON trim(lower(c.company_name), ' ') = trim(lower(s.company_name), ' ')
)
SELECT * FROM matched WHERE (SELECT count(*) = count(DISTINCT position_id) FROM matched)
