-- New ids depend on how the stream is batched, so they are left out.
SELECT * EXCLUDE (position_id) FROM ${offers_upsert}
