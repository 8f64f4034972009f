"""Structured Streaming jobs over landing folders: release ingestion, the maintained panel, and the
revisions feed (de-duplication, lateness, daily counts, keyed upsert)."""
