WITH loaded AS ${offers_upsert},
tagged AS (WITH positions AS (FROM loaded) FROM ${tagged_positions}),
judged AS (WITH positions AS (FROM tagged) FROM ${judged_silver})
SELECT url, title, company_name, k_words_desc, experience, date_registered
FROM judged
WHERE outcome = 'gold'
