"""Batch jobs: cleaning, reporting, publication, ingest and incremental refresh."""
