-- Every posting with the tags that its description earns now.
SELECT *, coalesce(nullif(concat_ws(',',
    if(contains(lower(description), 'sql'), 'sql', NULL),
    if(contains(lower(description), 'databricks'), 'databricks', NULL),
    if(contains(lower(description), 'python'), 'python', NULL),
    if(regexp_matches(lower(description), 'azure data factory|adf'), 'ADF', NULL),
    if(contains(lower(description), 'migration'), 'migration', NULL),
    if(contains(lower(description), 'spark'), 'spark', NULL),
    if(contains(lower(description), 'higher education'), 'education', NULL),
    if(contains(lower(description), 'abgeschlossenes studium'), 'education', NULL),
    if(contains(lower(description), 'wykształcenie'), 'education', NULL)), ''), 'none') AS new_tags
FROM positions
