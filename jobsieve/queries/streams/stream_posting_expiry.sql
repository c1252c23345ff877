SELECT url, fetched_at AS last_seen_at,
       lead(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS back_at
FROM (SELECT DISTINCT url, fetched_at FROM offers WHERE url <> '')
QUALIFY (back_at IS NULL OR back_at > fetched_at + INTERVAL 72 HOUR)
    AND fetched_at + INTERVAL 72 HOUR < max(fetched_at) OVER ()
