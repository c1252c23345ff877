-- Every offer that may stand for its address in the alert log.
WITH unknown AS (FROM ${valid_offers} ANTI JOIN positions USING (url)),
tagged AS (WITH positions AS (FROM unknown) FROM ${freshly_tagged}),
tested AS (WITH positions AS (FROM tagged) FROM ${normalized_positions})
SELECT url, fetched_at, title, new_tags AS k_words_desc
FROM tested ANTI JOIN ${rule_matches} USING (fetched_at, listing_url, card_pos)
WHERE new_tags <> 'none'
