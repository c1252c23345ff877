WITH lives AS (
    SELECT coalesce(source_name, '') AS board,
           (max(fetched_at)::DATE - min(fetched_at)::DATE + 1)::INTEGER AS days,
           max(fetched_at)::DATE < max(max(fetched_at)) OVER (PARTITION BY board)::DATE AS is_gone
    FROM offers
    WHERE url <> ''
    GROUP BY board, url
), counted AS (
    SELECT board AS source_name, days_online, count(*) AS at_risk,
           count(*) FILTER (is_gone AND days = days_online) AS withdrawn
    FROM (SELECT DISTINCT board, days AS days_online FROM lives) JOIN lives USING (board)
    WHERE days >= days_online
    GROUP BY ALL
)
SELECT *, product(1 - withdrawn / at_risk) OVER (PARTITION BY source_name ORDER BY days_online)
              AS still_online
FROM counted
