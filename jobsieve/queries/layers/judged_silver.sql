-- Silver before companies are linked, with what becomes of each posting.
WITH silver AS ${silver_rebuild},
tested AS (SELECT * FROM silver WHERE date_registered = (SELECT max(date_registered) FROM silver))
SELECT *, CASE WHEN position_id NOT IN (SELECT position_id FROM tested) THEN 'stale'
               WHEN position_id IN (SELECT position_id FROM ${rule_matches}) THEN 'excluded'
               ELSE 'gold' END AS outcome
FROM silver
