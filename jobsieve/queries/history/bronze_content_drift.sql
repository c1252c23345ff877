WITH latest AS (
    SELECT * FROM ${valid_offers}
    QUALIFY row_number() OVER (PARTITION BY url
                               ORDER BY fetched_at DESC, listing_url DESC, card_pos DESC) = 1
), cells AS (
    SELECT position_id, url, fetched_at, field, cell
    FROM (FROM positions UNION ALL BY NAME FROM latest)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (
        title, description, key_words, source_name, category, salary, type_of_work, experience,
        employment_type, operating_mode, company_name))
)
SELECT kept.position_id, field, kept.cell AS stored_value, seen.cell AS seen_value,
       seen.fetched_at AS seen_at
FROM cells kept JOIN cells seen USING (url, field)
WHERE kept.position_id IS NOT NULL AND seen.fetched_at IS NOT NULL
  AND kept.cell IS DISTINCT FROM seen.cell
