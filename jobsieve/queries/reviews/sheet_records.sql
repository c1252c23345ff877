SELECT *, try_cast(f[1] AS DECIMAL(38, 10)) AS value, try_cast(f[2] AS DECIMAL(38, 10)) AS id,
       len([x FOR x IN f[1:3] IF NOT regexp_full_match(x, ' *[+-]?\d{1,28}(\.\d{1,10})? *')]) = 0
           AS numbers
FROM ${sheet_fields}
