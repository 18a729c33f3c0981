"""Structured Streaming and incremental versions of the staging and sales jobs."""
