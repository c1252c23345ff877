SELECT source_name, listing_url, fetched_at, card_pos, url, reasons
FROM ${offer_faults}
WHERE reasons <> ''
