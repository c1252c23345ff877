-- The edit distance in code points between `one` and `other` of each row of `pairs`. DuckDB counts
-- bytes, so each pair's characters are first renamed to single bytes.
SELECT * EXCLUDE (letters),
       levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN split(one, '')], ''),
                   array_to_string([chr(list_position(letters, c)) FOR c IN split(other, '')], ''))
           ::INTEGER AS distance
FROM (SELECT *, list_distinct(split(one || other, '')) AS letters
      FROM pairs
      WHERE levenshtein(one, other) <= 8)
