"""Schemas, table readers and writers, and the JSONL landing-file parser."""
