"""Composed jobs (ingest, curate, summarise, validate) and the named queries."""
