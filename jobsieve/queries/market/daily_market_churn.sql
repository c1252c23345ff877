WITH shown AS (
    SELECT *, dense_rank() OVER (PARTITION BY board ORDER BY day) AS crawl,
           min(day) OVER (PARTITION BY board, url) AS first_day
    FROM (SELECT DISTINCT coalesce(source_name, '') AS board, url, fetched_at::DATE AS day
          FROM offers WHERE url <> '')
), carried AS (SELECT board, url, crawl + 1 AS crawl, true AS was_there FROM shown)
SELECT board AS source_name, max(day) AS day, count(day) AS seen,
       count(*) FILTER (day = first_day) AS first_seen, count(day) FILTER (was_there) AS continued,
       count(*) FILTER (day > first_day AND was_there IS NULL) AS returned,
       count(*) - count(day) AS gone
FROM shown FULL JOIN carried USING (board, url, crawl)
GROUP BY board, crawl
HAVING count(day) > 0
