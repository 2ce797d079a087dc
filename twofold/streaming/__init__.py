"""Continuous and incremental ingestion: Structured Streaming jobs and file-by-file landing ingest."""
