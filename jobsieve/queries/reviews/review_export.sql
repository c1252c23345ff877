SELECT a.value, g.position_id, company_id,
       nullif(COLUMNS('^(title|description|key_words|k_words_desc|url|source_name|category|salary)$'), ''),
       date_registered,
       nullif(COLUMNS('^(type_of_work|experience|employment_type|operating_mode|company_name)$'), '')
FROM ${gold_shortlist} g LEFT JOIN assessments a ON a.position_id = g.position_id
