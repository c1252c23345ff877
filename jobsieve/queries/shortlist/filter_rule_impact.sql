WITH judged AS ${judged_silver},
tested AS (SELECT * FROM judged WHERE outcome <> 'stale'),
hits AS (SELECT id_, count(*) OVER (PARTITION BY position_id) AS rules FROM ${rule_matches})
SELECT id_,
       coalesce(pkey IS NOT NULL AND plogic = 'exclude'
                AND pcolumn IN ('key_words', 'title', 'company', 'experience'), false) AS active,
       count(rules) AS matches, count(*) FILTER (rules = 1) AS sole_matches
FROM filter_rules LEFT JOIN hits USING (id_)
GROUP BY ALL
