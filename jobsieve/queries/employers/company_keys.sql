SELECT *, trim(lower(company_name), ' ') AS name_key FROM companies
