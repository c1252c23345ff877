WITH lists AS (SELECT position_id, key_words FROM positions)
SELECT position_id, skill, first_pos FROM ${listed_skills}
