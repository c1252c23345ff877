"""Batch jobs that run operators against the store, each published as a single commit."""
