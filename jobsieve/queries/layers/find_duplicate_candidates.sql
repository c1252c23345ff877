SELECT c.position_id AS pos_id
FROM candidates c
WHERE EXISTS (FROM ${duplicate_groups} g WHERE g.company_name || g.title = c.company_name || c.title)
  AND EXISTS (FROM candidates other
              WHERE other.title = c.title AND other.company_name = c.company_name
                AND (other.url < c.url OR other.url IS NOT NULL AND c.url IS NULL))
