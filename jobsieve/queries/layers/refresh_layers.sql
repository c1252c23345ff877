SELECT s.* REPLACE (l.company_id AS company_id, t.k_words_desc AS k_words_desc)
FROM ${judged_silver} s
JOIN ${link_companies} l ON l.position_id = s.position_id
JOIN ${tag_keywords} t ON t.position_id = s.position_id
