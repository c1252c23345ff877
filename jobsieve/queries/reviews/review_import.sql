SELECT position_id, value FROM ${stream_review_import}
