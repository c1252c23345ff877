WITH RECURSIVE names AS ${employer_keys},
pairs AS (
    SELECT a.name_key AS one, b.name_key AS other
    FROM names a JOIN names b ON abs(length(a.name_key) - length(b.name_key)) <= 1
),
links AS (SELECT * FROM ${name_distances} WHERE distance = 1),
reached(name_key, alias) AS (
    SELECT name_key, name_key FROM names
    UNION SELECT name_key, other FROM reached JOIN links ON one = alias
)
SELECT own.name_key, own.postings, first(alias ORDER BY kin.postings DESC, alias) AS main_key,
       count(*) AS group_keys
FROM reached JOIN names own USING (name_key) JOIN names kin ON kin.name_key = alias
GROUP BY ALL
