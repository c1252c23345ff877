-- Every offer with the reasons for which bronze would refuse it; '' if there are none.
SELECT *, concat_ws(',',
    CASE WHEN length(category) > 200 THEN 'category_too_long' END,
    CASE WHEN length(company_name) > 200 THEN 'company_name_too_long' END,
    CASE WHEN length(employment_type) > 200 THEN 'employment_type_too_long' END,
    CASE WHEN length(experience) > 200 THEN 'experience_too_long' END,
    CASE WHEN length(key_words) > 2000 THEN 'key_words_too_long' END,
    CASE WHEN length(operating_mode) > 200 THEN 'operating_mode_too_long' END,
    CASE WHEN length(salary) > 200 THEN 'salary_too_long' END,
    CASE WHEN length(source_name) > 200 THEN 'source_name_too_long' END,
    CASE WHEN length(title) > 500 THEN 'title_too_long' END,
    CASE WHEN length(type_of_work) > 200 THEN 'type_of_work_too_long' END,
    CASE WHEN url IS NULL THEN 'url_null' END,
    CASE WHEN length(url) > 1000 THEN 'url_too_long' END) AS reasons
FROM offers
