WITH searched AS (
    SELECT position_id, title,
           regexp_extract_all(concat_ws(' ', title, description, key_words), '[\pL\pN]+') AS words
    FROM positions
    WHERE date_registered = (SELECT max(date_registered) FROM positions)
), repeats AS (
    SELECT position_id, title, len(words) AS length, lower(word) AS word, count(*) AS f
    FROM (SELECT *, unnest(words) AS word FROM searched)
    GROUP BY ALL
), weights AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n,
           ln(1 + ((SELECT count(*) FROM searched) - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM searched))) AS weight
    FROM repeats
), asked AS (
    SELECT search, unnest(string_split(lower(search), ' ')) AS word
    FROM (VALUES ('Python SQL Spark'), ('Azure Data Factory'), ('inżynier danych')) AS given(search)
), scored AS (
    SELECT search, position_id, title, count(*)::INT AS matched_words, sum(weight) AS score
    FROM weights JOIN asked USING (word)
    GROUP BY ALL
)
SELECT search,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, position_id)::INT AS place,
       position_id, title, matched_words, score
FROM scored
QUALIFY place <= 100
