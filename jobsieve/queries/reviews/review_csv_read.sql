SELECT file_name, record_no, value, id AS position_id,
       try_cast(f[3] AS DECIMAL(38, 10)) AS company_id, f[4] AS title, f[5] AS description,
       f[6] AS key_words, f[7] AS k_words_desc, f[8] AS url, f[9] AS source_name, f[10] AS category,
       f[11] AS salary, f[12] AS date_registered, f[13] AS type_of_work, f[14] AS experience,
       f[15] AS employment_type, f[16] AS operating_mode, f[17] AS company_name
FROM ${sheet_records}
QUALIFY bool_and(complete AND numbers) OVER (PARTITION BY file_name)
