SELECT position_id, coalesce(t.k_words_desc, new_tags) AS k_words_desc,
       t.k_words_desc IS NULL AS newly_tagged
FROM ${freshly_tagged} t
