-- Builds every run day's bronze in full.
WITH usable AS ${valid_offers},
runs AS (
    SELECT DISTINCT fetched_at::DATE AS run_day FROM usable
    WHERE fetched_at::DATE > (SELECT coalesce(max(date_registered), '-infinity') FROM positions)
),
loaded AS ${offers_upsert},
content AS (WITH positions AS (FROM loaded) FROM ${normalized_positions}),
dated AS (
    SELECT run_day, url, max(day) AS day
    FROM (SELECT url, date_registered AS day FROM positions
          UNION SELECT url, fetched_at::DATE FROM usable)
    JOIN runs ON day IS NULL OR day <= run_day
    GROUP BY ALL
),
silver AS (
    SELECT * EXCLUDE (description) FROM dated JOIN content USING (url)
    QUALIFY title IS NULL OR company_name IS NULL
         OR row_number() OVER (PARTITION BY run_day, title, company_name ORDER BY url) = 1
),
tested AS (SELECT * FROM silver QUALIFY day = max(day) OVER (PARTITION BY run_day))
SELECT run_day, url, title, company_name
FROM tested ANTI JOIN ${rule_matches} USING (run_day, url)
