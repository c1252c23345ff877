SELECT company_name, title, count(*) AS postings, count(DISTINCT source_name) AS boards,
       first(position_id ORDER BY url, position_id) AS kept_id, min(url) AS kept_url,
       max(date_registered) AS last_seen
FROM positions
WHERE company_name IS NOT NULL AND title IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
