SELECT * EXCLUDE (new_tags) REPLACE (coalesce(k_words_desc, new_tags) AS k_words_desc)
FROM ${freshly_tagged}
