-- The sizes of the layers after one refresh of a store that had none before.
WITH published AS ${refresh_layers},
bronze AS (SELECT count(*) AS n, count(*) - count(k_words_desc) AS untagged FROM positions)
SELECT count(*) > 0 OR (SELECT n FROM bronze) = 0 AS committed, (SELECT n FROM bronze) AS bronze_rows,
       if(count(*) > 0, 0, (SELECT untagged FROM bronze)) AS untagged_rows, count(*) AS silver_rows,
       count(*) FILTER (outcome = 'excluded') AS excluded_rows,
       count(*) FILTER (outcome = 'gold') AS gold_rows, max(date_registered) AS silver_date
FROM published
