WITH lists AS (
    SELECT key_words, coalesce(experience, '') AS experience,
           try_cast(regexp_extract(replace(replace(salary, ' ', ''), chr(160), ''), '[0-9]+')
                    AS BIGINT) AS pay
    FROM ${silver_rebuild}
)
SELECT skill, experience, count(*) AS postings, min(pay) AS min_pay, max(pay) AS max_pay,
       avg(pay) AS mean_pay, median(pay)::DOUBLE AS median_pay
FROM ${listed_skills}
WHERE pay BETWEEN 1000 AND 999999
GROUP BY ALL
