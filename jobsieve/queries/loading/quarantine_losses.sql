WITH refused AS (
    SELECT *, unnest(split(reasons, ',')) AS reason,
           url NOT IN (SELECT url FROM positions UNION SELECT url FROM ${valid_offers}) AS lost
    FROM (SELECT DISTINCT * FROM ${offers_quarantine})
)
SELECT coalesce(source_name, '') AS source_name, reason, count(*) AS sightings,
       count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (lost) AS lost_urls
FROM refused
GROUP BY 1, 2
