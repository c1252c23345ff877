-- Every row of `tested` with the id of each active filter rule that it matches.
SELECT t.*, r.id_
FROM tested t JOIN filter_rules r
  ON r.plogic = 'exclude'
 AND lower(CASE r.pcolumn WHEN 'key_words' THEN key_words WHEN 'title' THEN title
                          WHEN 'company' THEN company_name WHEN 'experience' THEN experience END)
     LIKE '%' || lower(r.pkey) || '%' ESCAPE '\'
