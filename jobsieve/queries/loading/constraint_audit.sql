WITH cells(table_name, column_name, cell) AS (
    SELECT 'positions', 'position_id', position_id::VARCHAR FROM positions
    UNION ALL SELECT 'positions', 'url', url FROM positions
    UNION ALL SELECT 'positions', 'company_id', company_id::VARCHAR FROM positions
    UNION ALL SELECT 'companies', 'company_id', company_id::VARCHAR FROM companies
    UNION ALL SELECT 'companies', 'company_name', company_name FROM companies
    UNION ALL SELECT 'applications', 'sendout_id', sendout_id::VARCHAR FROM applications
    UNION ALL SELECT 'applications', 'position_id', position_id::VARCHAR FROM applications
    UNION ALL SELECT 'assessments', 'position_id', position_id::VARCHAR FROM assessments
    UNION ALL SELECT 'candidates', 'url', url FROM candidates
    UNION ALL SELECT 'translation_rules', 'id_', id_::VARCHAR FROM translation_rules
    UNION ALL SELECT 'filter_rules', 'id_', id_::VARCHAR FROM filter_rules
    UNION ALL SELECT 'offers', 'url', url FROM offers
), checks(table_name, column_name, kind, parent) AS (
    SELECT *, unnest(['not_null', 'unique']), NULL::VARCHAR
    FROM (VALUES ('positions', 'position_id'), ('positions', 'url'), ('companies', 'company_id'),
                 ('companies', 'company_name'), ('applications', 'sendout_id'),
                 ('translation_rules', 'id_'), ('filter_rules', 'id_'), ('offers', 'url'))
    UNION ALL
    VALUES ('assessments', 'position_id', 'unique', NULL),
           ('candidates', 'url', 'unique', NULL),
           ('positions', 'company_id', 'foreign_key', 'companies'),
           ('applications', 'position_id', 'foreign_key', 'positions'),
           ('assessments', 'position_id', 'foreign_key', 'positions')
), counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT c.table_name, c.column_name, c.kind, coalesce(sum(own.n), 0)::BIGINT AS checked_rows,
       coalesce(sum(own.n) FILTER (CASE c.kind
           WHEN 'not_null' THEN own.cell IS NULL
           WHEN 'unique' THEN own.cell IS NOT NULL AND own.n > 1
           ELSE own.cell IS NOT NULL AND above.cell IS NULL END), 0)::BIGINT AS violations
FROM checks c
LEFT JOIN counted own ON own.table_name = c.table_name AND own.column_name = c.column_name
LEFT JOIN counted above
    ON above.table_name = c.parent AND above.column_name = c.column_name AND above.cell = own.cell
GROUP BY ALL
