WITH keys AS ${translated_keys},
counted AS (
    SELECT attribute, trim(cell, ' ') AS raw_value, count(*) AS postings
    FROM positions
    UNPIVOT (cell FOR attribute IN (type_of_work, experience, employment_type, operating_mode))
    GROUP BY ALL
),
once AS (
    SELECT counted.*, if(raw IS NULL, raw_value, translated) AS translated,
           coalesce(fired, 0) AS rules_fired
    FROM counted LEFT JOIN keys ON raw = raw_value
)
SELECT once.*, raw IS NULL OR keys.translated IS NOT DISTINCT FROM once.translated AS settled
FROM once LEFT JOIN keys ON raw = once.translated
