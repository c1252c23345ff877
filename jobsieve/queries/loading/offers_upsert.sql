WITH seen AS (
    SELECT *, max(fetched_at::DATE) OVER (PARTITION BY url) AS last_day
    FROM ${valid_offers}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, listing_url, card_pos) = 1
)
SELECT p.* REPLACE (greatest(p.date_registered, seen.last_day) AS date_registered)
FROM positions p LEFT JOIN seen ON seen.url = p.url
UNION ALL
SELECT (SELECT greatest(max(position_id), 0) FROM positions) + row_number() OVER (ORDER BY md5(url)),
       NULL, title, description, key_words, NULL, url, source_name, category, salary, last_day,
       type_of_work, experience, employment_type, operating_mode, company_name
FROM seen
WHERE url NOT IN (SELECT url FROM positions)
