WITH cells AS (
    SELECT coalesce(source_name, '') AS source_name, fetched_at::DATE AS day, field, cell
    FROM (SELECT DISTINCT * FROM offers)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (
        url, title, description, key_words, category, salary, type_of_work, experience,
        employment_type, operating_mode, company_name))
), daily AS (
    SELECT source_name, day, field, count(*) AS sightings, count(*) FILTER (cell <> '') AS filled
    FROM cells
    GROUP BY ALL
)
SELECT *, filled / sightings AS fill_rate,
       (SELECT sum(p.filled) / sum(p.sightings)
        FROM daily p
        WHERE p.source_name = d.source_name AND p.field = d.field
          AND p.day BETWEEN d.day - 7 AND d.day - 1) AS prior_rate
FROM daily d
