SELECT coalesce(g.source_name, '') AS source_name,
       row_number() OVER (PARTITION BY coalesce(g.source_name, '')
                          ORDER BY c.score DESC NULLS LAST, g.url)::INTEGER AS place,
       g.position_id, g.title, g.company_name, c.score AS company_score
FROM ${gold_shortlist} g LEFT JOIN companies c USING (company_id)
WHERE NOT EXISTS (FROM assessments a WHERE a.position_id = g.position_id AND a.value IS NOT NULL)
QUALIFY place <= 20
