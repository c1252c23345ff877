SELECT position_id, url, title, company_name, date_registered,
       if(title IS NULL OR company_name IS NULL, 0, count(*) OVER job - 1) AS dropped
FROM positions
WINDOW job AS (PARTITION BY title, company_name)
QUALIFY title IS NULL OR company_name IS NULL
     OR row_number() OVER (job ORDER BY date_registered DESC NULLS LAST, url, position_id) = 1
