WITH one AS ${refreshed_sizes},
after_one AS (
    SELECT * FROM ${tagged_positions} WHERE (SELECT committed FROM one)
    UNION ALL SELECT * FROM positions WHERE NOT (SELECT committed FROM one)
),
loaded AS (WITH positions AS (FROM after_one) FROM ${offers_upsert}),
two AS (WITH positions AS (FROM loaded) FROM ${refreshed_sizes})
SELECT 1 AS run_no, * FROM one
UNION ALL SELECT 2, * FROM two WHERE committed
UNION ALL
SELECT 2, false, two.bronze_rows, two.untagged_rows, one.silver_rows, one.excluded_rows,
       one.gold_rows, one.silver_date
FROM two JOIN one ON NOT two.committed
