"""Machine learning jobs on postings: prediction, similarity search and matching."""
