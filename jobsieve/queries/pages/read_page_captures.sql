WITH captures AS (SELECT *, count(*) AS copies FROM board_pages GROUP BY ALL)
SELECT source_name, kind, fetched_at::DATE AS day, sum(copies)::BIGINT AS delivered,
       count(*) AS captures, count(DISTINCT url) AS urls, count(*) - count(html) AS failed,
       coalesce(sum(length(html)), 0)::BIGINT AS html_chars, max(fetched_at) AS last_fetched_at
FROM captures
GROUP BY ALL
