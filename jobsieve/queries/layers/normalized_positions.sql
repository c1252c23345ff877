WITH keys AS ${translated_keys}
SELECT p.* REPLACE (
    if(a.raw IS NULL, trim(type_of_work, ' '), a.translated) AS type_of_work,
    if(b.raw IS NULL, trim(experience, ' '), b.translated) AS experience,
    if(c.raw IS NULL, trim(employment_type, ' '), c.translated) AS employment_type,
    if(d.raw IS NULL, trim(operating_mode, ' '), d.translated) AS operating_mode)
FROM positions p
LEFT JOIN keys a ON a.raw = trim(type_of_work, ' ')
LEFT JOIN keys b ON b.raw = trim(experience, ' ')
LEFT JOIN keys c ON c.raw = trim(employment_type, ' ')
LEFT JOIN keys d ON d.raw = trim(operating_mode, ' ')
