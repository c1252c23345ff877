-- Grows each posting's frequent sets by one skill at a time.
WITH RECURSIVE held AS ${posting_skills},
total AS (SELECT count(DISTINCT position_id) AS n FROM held),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY skill) / (SELECT n FROM total) AS share FROM held
),
grown(position_id, bundle, by_chance) AS (
    SELECT position_id, [skill], share FROM weighed
    UNION ALL
    SELECT position_id, list_append(bundle, skill), by_chance * share
    FROM grown JOIN weighed USING (position_id)
    WHERE skill > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, skill) >= greatest(10, (SELECT n FROM total) / 100)
)
SELECT '{' || array_to_string([
           if(s = 'null' OR regexp_matches(s, '[\s\v,{}"\\]'),
              '"' || replace(replace(s, '\', '\\'), '"', '\"') || '"', s) FOR s IN bundle], ',')
           || '}' AS skills,
       len(bundle)::INTEGER AS skill_count, count(*) AS postings,
       count(*) / (SELECT n FROM total) / max(by_chance) AS lift
FROM grown
WHERE len(bundle) > 1
GROUP BY bundle
