SELECT coalesce(p.source_name, '') AS source_name, count(*) AS bronze_rows,
       count(outcome) AS silver_rows, count(*) FILTER (outcome <> 'stale') AS current_rows,
       count(*) FILTER (outcome = 'excluded') AS excluded_rows,
       count(*) FILTER (outcome = 'gold') AS gold_rows, max(p.date_registered) AS last_seen
FROM positions p LEFT JOIN ${judged_silver} s USING (position_id)
GROUP BY 1
