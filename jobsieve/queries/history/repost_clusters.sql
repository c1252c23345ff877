WITH RECURSIVE traits AS (
    SELECT position_id, trim(lower(company_name), ' ') AS employer, unnest([1, 2]) AS kind,
           unnest([trim(lower(title), ' '), description]) AS trait
    FROM positions
), spokes AS (
    SELECT position_id AS a, min(position_id) OVER (PARTITION BY employer, kind, trait) AS b
    FROM traits
    WHERE employer <> '' AND trait <> ''
), links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(position_id, origin) AS (
    SELECT position_id, position_id FROM positions
    UNION SELECT b, origin FROM reached JOIN links ON a = position_id WHERE origin < b
)
SELECT position_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY position_id
