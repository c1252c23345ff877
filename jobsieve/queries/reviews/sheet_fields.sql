-- The fields of every record. A comma or line end separates if an even number of quotes precedes it.
WITH pieces AS (
    SELECT file_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT file_name,
                 regexp_extract_all(if(csv_text[-1] = chr(10), csv_text, csv_text || chr(10)),
                                    '\r?\n|[",\r]|[^",\r\n]+') AS parts
          FROM review_files)
), marked AS (
    SELECT *, count(*) FILTER (piece = '"') OVER so_far % 2 = 0 AS outside,
           outside AND piece[-1] = chr(10) AS ends_record,
           ends_record OR outside AND piece = ',' AS ends_field
    FROM pieces
    WINDOW so_far AS (PARTITION BY file_name ORDER BY n)
), numbered AS (
    SELECT *, count(*) FILTER (ends_record) OVER earlier AS record_no,
           count(*) FILTER (ends_field) OVER earlier AS field_no
    FROM marked
    WINDOW earlier AS (PARTITION BY file_name ORDER BY n
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cells AS (
    SELECT file_name, record_no, field_no, bool_or(ends_record) AS ended,
           string_agg(if(ends_field, '', piece), '' ORDER BY n) AS cell
    FROM numbered
    GROUP BY ALL
)
SELECT file_name, record_no::INTEGER AS record_no,
       list(nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '') ORDER BY field_no) AS f,
       bool_or(ended) AND count(*) = 17 AS complete
FROM cells
WHERE record_no > 0
GROUP BY ALL
