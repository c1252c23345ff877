-- Where one pass through the rules takes each key, following it from rule to next rule.
WITH RECURSIVE steps(raw, translated, last_id, fired) AS (
    SELECT pkey, arg_min_null(pvalue, id_), min(id_), 1
    FROM translation_rules WHERE pkey IS NOT NULL GROUP BY pkey
    UNION ALL
    SELECT s.raw, r.pvalue, r.id_, s.fired + 1
    FROM steps s JOIN translation_rules r ON r.pkey = s.translated AND r.id_ > s.last_id
    QUALIFY row_number() OVER (PARTITION BY s.raw ORDER BY r.id_) = 1
)
SELECT raw, arg_max_null(translated, fired) AS translated, max(fired) AS fired
FROM steps
GROUP BY raw
