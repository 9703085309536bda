"""Structured Streaming jobs: landing-file ingest and monitors over arriving loads."""
