WITH compared AS (
    SELECT *, row_number() OVER life AS n,
           [title, company_name, salary, description]
               IS DISTINCT FROM lag([title, company_name, salary, description]) OVER life AS edited
    FROM (SELECT DISTINCT * FROM offers WHERE url <> '')
    WINDOW life AS (PARTITION BY url ORDER BY fetched_at, listing_url, card_pos)
), numbered AS (
    SELECT *, count(*) FILTER (edited) OVER (PARTITION BY url ORDER BY n)::INTEGER AS version_no
    FROM compared
)
SELECT url, version_no, title, company_name, salary, description, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY url, version_no, title, company_name, salary, description
