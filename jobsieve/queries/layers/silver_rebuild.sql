SELECT *
FROM ${normalized_positions}
QUALIFY title IS NULL OR company_name IS NULL
     OR row_number() OVER (PARTITION BY title, company_name ORDER BY url, position_id) = 1
