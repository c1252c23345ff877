WITH lists AS (
    SELECT date_trunc('week', fetched_at)::DATE AS week_start, url, key_words
    FROM offers WHERE url <> ''
), demand AS (
    SELECT week_start, skill, count(DISTINCT url) AS postings FROM ${listed_skills} GROUP BY ALL
)
SELECT d.*,
       d.postings / (SELECT count(DISTINCT url) FROM lists l WHERE l.week_start = d.week_start)
           AS share,
       coalesce(earlier.postings, 0) AS previous_postings
FROM demand d
LEFT JOIN demand earlier ON earlier.skill = d.skill AND earlier.week_start = d.week_start - 7
