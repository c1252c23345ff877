-- Every row of `lists` with each distinct skill in its key_words.
WITH items AS (
    SELECT key_words, unnest(found) AS item, generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT DISTINCT key_words,
                 regexp_extract_all(key_words, '(?s)"([^"\\]|\\.)*"|[^,{}"\\]+') AS found
          FROM lists)
    WHERE key_words = '{' || array_to_string(found, ',') || '}'
), skills AS (
    SELECT key_words, trim(lower(regexp_replace(if(item[1] = '"', item[2:-2], item),
                                                '(?s)\\(.)', '\1', 'g')), ' ') AS skill,
           min(place)::INTEGER AS first_pos
    FROM items
    WHERE item <> 'NULL' AND skill <> ''
    GROUP BY ALL
)
SELECT * FROM lists JOIN skills USING (key_words)
