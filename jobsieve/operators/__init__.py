"""DataFrame transformations for each pipeline stage, from pages to the shortlist."""
