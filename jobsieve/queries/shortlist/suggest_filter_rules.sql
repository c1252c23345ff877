SELECT skill, count(*) AS scored, count(*) FILTER (value <= 2) AS low, avg(value) AS mean_value,
       scored >= 10 AND 10 * low >= 7 * scored AND NOT EXISTS (
           FROM filter_rules
           WHERE plogic = 'exclude' AND pcolumn = 'key_words' AND lower(pkey) = skill) AS suggested
FROM ${posting_skills} JOIN assessments USING (position_id)
WHERE value IS NOT NULL
GROUP BY skill
