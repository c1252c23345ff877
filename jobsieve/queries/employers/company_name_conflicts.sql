SELECT company_id, company_name, name_key, count(*) OVER (PARTITION BY name_key) AS namesakes,
       (SELECT count(*) FROM positions p WHERE trim(lower(p.company_name), ' ') = name_key)
           AS stored_postings,
       (SELECT count(DISTINCT url) FROM offers o WHERE trim(lower(o.company_name), ' ') = name_key)
           AS incoming_urls
FROM ${company_keys}
QUALIFY namesakes > 1
