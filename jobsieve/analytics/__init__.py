"""Read-only reports on the crawl, the shortlist, employers, skills and applications."""
