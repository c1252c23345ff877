SELECT trim(lower(company_name), ' ') AS name_key, count(*) AS sightings
FROM offers
WHERE name_key <> ''
GROUP BY name_key
QUALIFY 200 * sightings >= sum(sightings) OVER ()
