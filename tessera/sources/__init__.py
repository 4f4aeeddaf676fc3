"""Table and file sources, and validated ingest jobs."""
