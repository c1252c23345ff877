WITH days AS (SELECT DISTINCT url, fetched_at::DATE AS day FROM offers WHERE url <> ''),
runs AS (
    SELECT url, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - row_number() OVER (PARTITION BY url ORDER BY day)::INTEGER AS run FROM days)
    GROUP BY url, run
)
SELECT url, row_number() OVER life::INTEGER AS spell_no, first_day, last_day,
       (first_day - lag(last_day) OVER life - 1)::INTEGER AS days_away,
       last_day = max(last_day) OVER () AS ongoing
FROM runs
WINDOW life AS (PARTITION BY url ORDER BY first_day)
