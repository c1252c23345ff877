SELECT coalesce(source_name, '') AS source_name, date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS sightings, count(*) FILTER (reasons <> '') AS invalid,
       count(*) - count(*) FILTER (title <> '' AND company_name <> '') AS blank,
       count(DISTINCT url) AS urls
FROM (SELECT DISTINCT * FROM ${offer_faults})
GROUP BY 1, 2
