WITH loaded AS ${offers_upsert},
earlier AS (SELECT * FROM ${judged_silver} WHERE outcome = 'gold'),
later AS (WITH positions AS (FROM loaded) FROM ${judged_silver})
SELECT url, coalesce(l.title, e.title) AS title,
       coalesce(l.company_name, e.company_name) AS company_name,
       CASE WHEN l.outcome = 'gold' AND e.outcome = 'gold' THEN 'kept'
            WHEN l.outcome = 'gold' THEN if(url IN (SELECT url FROM positions), 'returned', 'new')
            WHEN l.outcome IS NULL THEN 'displaced'
            ELSE 'not_seen' END AS change
FROM earlier e FULL JOIN later l USING (url)
WHERE 'gold' IN (e.outcome, l.outcome)
