SELECT position_id, k_words_desc AS old_tags, new_tags
FROM ${freshly_tagged}
WHERE k_words_desc <> new_tags
